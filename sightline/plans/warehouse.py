"""The declared data checks and the warehouse build they gate.

47 checks are declared: 23 on the three stored source tables, 22 on the built
weather table and 2 on the sightings table.  ``build_warehouse`` runs the
source checks, then builds, checks and publishes each model in turn, stopping
downstream of the first failing stage.  A model is staged and checked before it
is published, so a failing model never replaces a good one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import quality as q
from sightline.plans.context import fresh_store, load
from sightline.plans.sightings import build_sightings
from sightline.plans.weather import build_weather
from sightline.schemas import GEOCODED, REPORT_CLASSES, REPORTS, SEASONS, SIGHTINGS_COLUMNS, WEATHER_CACHE
from sightline.sources.store import TableStore

SOURCE_SUITE: dict[str, list[q.Check]] = {
    "reports": [
        q.not_null("season"), q.not_null("state"), q.not_null("county"), q.not_null("report_number"),
        q.not_null("report_class"), q.not_null("pulled_datetime"),
        q.unique("report_number"),
        q.accepted_values("season", SEASONS),
        q.accepted_values("report_class", REPORT_CLASSES),
    ],
    "weather_cache": [
        q.not_null("hexid"), q.not_null("timestamp"), q.not_null("date_pulled"),
        q.unique_combination("hexid", "timestamp"),
    ],
    "geocoded": [
        q.not_null("number"), q.not_null("title"), q.not_null("classification"), q.not_null("timestamp"),
        q.not_null("latitude"), q.not_null("longitude"), q.not_null("hexid"),
        q.unique("number"), q.unique("title"),
        q.accepted_values("classification", REPORT_CLASSES),
    ],
}

WEATHER_SUITE: list[q.Check] = [
    q.not_null_proportion("temperature_high", 0.95),
    q.not_null_proportion("temperature_low", 0.95),
    q.not_null_proportion("temperature_mid", 0.9),
    q.not_null_proportion("dew_point", 0.9),
    q.not_null_proportion("humidity", 0.9),
    q.not_null_proportion("cloud_cover", 0.9),
    q.not_null_proportion("precip_probability", 0.9),
    q.not_null_proportion("summary", 0.9),
    q.not_null_proportion("conditions", 0.9),
    q.not_null_proportion("visibility", 0.9),
    q.not_null_proportion("wind_bearing", 0.9),
    q.not_null_proportion("wind_speed", 0.9),
    q.not_null("moon_phase"),
    q.accepted_range("humidity", 0, 100),
    q.accepted_range("cloud_cover", 0, 100),
    q.accepted_range("moon_phase", 0, 1),
    q.accepted_range("precip_intensity", 0, None),
    q.accepted_range("precip_probability", 0, 100),
    q.accepted_range("uv_index", 0, 10),
    q.accepted_range("visibility", 0, None),
    q.accepted_range("wind_bearing", 0, 360),
    q.accepted_range("wind_speed", 0, None),
]

SIGHTINGS_SUITE: list[q.Check] = [q.not_null("number"), q.unique("number")]

MODEL_SUITE = {"weather": WEATHER_SUITE, "sightings": SIGHTINGS_SUITE}


def _only(kind: str) -> dict[str, list[q.Check]]:
    suites = {**SOURCE_SUITE, **MODEL_SUITE}
    return {t: [c for c in checks if c.kind == kind] for t, checks in suites.items()}


def _tables(reports: DataFrame, geocoded: DataFrame, cache: DataFrame, needed: set[str]) -> dict[str, DataFrame]:
    tables = {"reports": reports, "geocoded": geocoded, "weather_cache": cache}
    if needed & {"weather", "sightings"}:
        weather = build_weather(cache)
        tables["weather"] = weather
        if "sightings" in needed:
            tables["sightings"] = build_sightings(reports, geocoded, weather)
    return tables


def checks_of_kind(reports: DataFrame, geocoded: DataFrame, cache: DataFrame, kind: str) -> DataFrame:
    """Every declared check of one kind, over stored sources and built models."""
    suite = {t: cs for t, cs in _only(kind).items() if cs}
    return q.run_suite(_tables(reports, geocoded, cache, set(suite)), suite)


def check_source_tables(reports: DataFrame, geocoded: DataFrame, cache: DataFrame) -> DataFrame:
    return q.run_suite({"reports": reports, "weather_cache": cache, "geocoded": geocoded}, SOURCE_SUITE)


def check_weather_model(weather: DataFrame) -> DataFrame:
    return q.run_checks(weather, "weather", WEATHER_SUITE)


def check_sightings_model(sightings: DataFrame) -> DataFrame:
    return q.run_checks(sightings, "sightings", SIGHTINGS_SUITE)


def check_failing_values(reports: DataFrame, geocoded: DataFrame, cache: DataFrame) -> DataFrame:
    """The offending values behind each failing source check."""
    tables = {"reports": reports, "weather_cache": cache, "geocoded": geocoded}
    parts = [q.failing_values(tables[t], t, checks) for t, checks in SOURCE_SUITE.items()]
    return reduce(DataFrame.unionByName, parts)


def _stage_results(results: DataFrame, stage: str) -> DataFrame:
    # Check results are a few rows; checkpointing runs the checks once and cuts lineage.
    return results.withColumn("stage", F.lit(stage)).checkpoint(eager=True)


def build_warehouse(store: TableStore) -> DataFrame:
    """Check the sources, then build, check and publish ``weather`` and ``sightings``.

    Returns the rows of every check that ran, with the stage it belongs to
    ('sources', 'weather' or 'sightings').
    """
    reports = store.read("reports", REPORTS)
    geocoded = store.read("geocoded", GEOCODED)
    cache = store.read("weather_cache", WEATHER_CACHE)
    results = [_stage_results(check_source_tables(reports, geocoded, cache), "sources")]
    if not q.all_passed(results[-1]):
        return results[-1]

    staged = store.stage("weather", build_weather(cache))
    weather = store.read_staged(staged)
    results.append(_stage_results(check_weather_model(weather), "weather"))
    if not q.all_passed(results[-1]):
        return reduce(DataFrame.unionByName, results)
    weather = store.promote("weather", staged)

    staged = store.stage("sightings", build_sightings(reports, geocoded, weather).select(*SIGHTINGS_COLUMNS))
    results.append(_stage_results(check_sightings_model(store.read_staged(staged)), "sightings"))
    if q.all_passed(results[-1]):
        store.promote("sightings", staged)
    return reduce(DataFrame.unionByName, results)


# -------------------------------------------------------------------------- jobs
def _sources(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"), load(spark, data_dir, "weather_cache")


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "not_null")


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "unique")


def check_unique_combination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "unique_combination")


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "accepted_values")


def check_accepted_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "accepted_range")


def check_not_null_proportion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks_of_kind(*_sources(spark, data_dir), "not_null_proportion")


def check_source_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_source_tables(*_sources(spark, data_dir))


def check_weather_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_weather_model(build_weather(load(spark, data_dir, "weather_cache")))


def check_sightings_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, geocoded, cache = _sources(spark, data_dir)
    return check_sightings_model(build_sightings(reports, geocoded, build_weather(cache)))


def check_failing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_failing_values(*_sources(spark, data_dir))


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated warehouse build over the stored tables of ``data_dir``."""
    return build_warehouse(fresh_store(spark, data_dir, "warehouse"))


# --------------------------------------------------------------- reference SQL
def _check_sql(table: str, check: q.Check) -> str:
    """DuckDB SQL giving one result row for one declared check over view ``table``."""
    cols = [f'"{c}"' for c in check.columns]
    c = cols[0]
    observed = "CAST(NULL AS DOUBLE)"
    if check.kind == "not_null":
        failures = f"(SELECT count(*) FROM {table} WHERE {c} IS NULL)"
    elif check.kind == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
    elif check.kind == "unique_combination":
        group = ", ".join(cols)
        failures = f"(SELECT count(*) FROM (SELECT {group} FROM {table} GROUP BY {group} HAVING count(*) > 1))"
    elif check.kind == "accepted_values":
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in check.values)
        failures = f"(SELECT count(DISTINCT {c}) FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
    elif check.kind == "accepted_range":
        conds = []
        if check.min_value is not None:
            conds.append(f"{c} < {check.min_value}")
        if check.max_value is not None:
            conds.append(f"{c} > {check.max_value}")
        failures = f"(SELECT count(*) FROM {table} WHERE {' OR '.join(conds)})"
    elif check.kind == "not_null_proportion":
        observed = (f"(SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count({c}) AS DOUBLE) / count(*) END "
                    f"FROM {table})")
        failures = f"(CASE WHEN {observed} < {check.at_least} THEN 1 ELSE 0 END)"
    else:
        raise ValueError(check.kind)
    return (f"SELECT '{table}' AS table_name, '{check.kind}' AS check_name, '{check.column_name}' AS column_name, "
            f"CAST({failures} AS BIGINT) AS failures, {observed} AS observed")


def _suite_sql(suite: dict[str, list[q.Check]]) -> str:
    from sightline.plans.sightings import SIGHTINGS_SQL
    from sightline.plans.weather import WEATHER_SQL

    parts = [_check_sql(t, ch) for t, checks in suite.items() for ch in checks]
    ctes = [f"weather AS ({WEATHER_SQL})"]
    if "sightings" in suite:
        ctes.append(f"sightings AS ({SIGHTINGS_SQL})")
    body = " UNION ALL ".join(parts)
    return f"WITH {', '.join(ctes)}, results AS ({body}) SELECT *, failures = 0 AS passed FROM results"


def _kind_sql(kind: str) -> str:
    return _suite_sql({t: cs for t, cs in _only(kind).items() if cs})


# One row per declared check of each kind, over stored sources and built models.
CHECK_NOT_NULL_SQL = _kind_sql("not_null")
CHECK_UNIQUE_SQL = _kind_sql("unique")
CHECK_UNIQUE_COMBINATION_SQL = _kind_sql("unique_combination")
CHECK_ACCEPTED_VALUES_SQL = _kind_sql("accepted_values")
CHECK_ACCEPTED_RANGE_SQL = _kind_sql("accepted_range")
CHECK_NOT_NULL_PROPORTION_SQL = _kind_sql("not_null_proportion")
# The 23 source checks, the 22 weather checks and the 2 sightings checks.
CHECK_SOURCE_TABLES_SQL = _suite_sql(SOURCE_SUITE)
CHECK_WEATHER_MODEL_SQL = _suite_sql({"weather": WEATHER_SUITE})
CHECK_SIGHTINGS_MODEL_SQL = _suite_sql({"sightings": SIGHTINGS_SUITE})


def _failing_values_sql(table: str, check: q.Check) -> str | None:
    cols = [f'"{c}"' for c in check.columns]
    head = f"SELECT '{table}' AS table_name, '{check.kind}' AS check_name, '{check.column_name}' AS column_name"
    if check.kind == "not_null":
        return (f"{head}, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count "
                f"FROM {table} WHERE {cols[0]} IS NULL HAVING count(*) > 0")
    if check.kind == "unique":
        c = cols[0]
        return (f"{head}, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count "
                f"FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")
    if check.kind == "unique_combination":
        parts = " || '|' || ".join(
            f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')" if c.strip('"') == "timestamp"
            else f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
        group = ", ".join(cols)
        return (f"{head}, {parts} AS value, CAST(count(*) AS BIGINT) AS row_count "
                f"FROM {table} GROUP BY {group} HAVING count(*) > 1")
    if check.kind == "accepted_values":
        c = cols[0]
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in check.values)
        return (f"{head}, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count "
                f"FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}) GROUP BY {c}")
    return None


# The offending values behind each failing source check, with their row counts.
CHECK_FAILING_VALUES_SQL = " UNION ALL ".join(
    sql for t, checks in SOURCE_SUITE.items() for ch in checks if (sql := _failing_values_sql(t, ch))
)
