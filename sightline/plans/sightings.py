"""The sightings table and the reports built on it.

``build_sightings`` is the warehouse's flagship: every stored report with its
map location and that day's weather in one 29-column table.  Reports without a
location and locations without a report are both kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.text import format_day, month_number
from sightline.operators.lookup import left_enrich, reconcile_parts
from sightline.plans.context import load
from sightline.plans.weather import build_weather
from sightline.schemas import SIGHTINGS_COLUMNS, SIGHTINGS_WEATHER_COLUMNS, WEATHER_KEY

MATCHED = "_weather_matched"


def build_sightings(reports: DataFrame, geocoded: DataFrame, weather: DataFrame, keep_match_flag: bool = False,
                    keep_month: bool = False) -> DataFrame:
    """Reports and locations joined on the report number (full outer), then the
    day weather of each location's exact (hexid, timestamp) (left join).

    Inputs are used as stored (repeated keys multiply rows).  ``number`` and
    ``classification`` prefer the report; ``date`` prefers the location's day
    (``yyyy-MM-dd``) and falls back to the report's free-text date.
    """
    r = reports.select(
        "observed", "location_details", "county", "state", "season",
        F.col("date").alias("_report_date"), F.col("month").alias("_report_month"), "report_number", "report_class",
    )
    g = geocoded.select(
        F.col("number").alias("_location_number"), "title",
        F.col("classification").alias("_location_class"), "timestamp", "latitude", "longitude", "hexid",
        F.lit(True).alias("_located"),
    )
    w = weather.select(*WEATHER_KEY, *SIGHTINGS_WEATHER_COLUMNS)
    # Only rows with a location can have weather; the others skip its join.
    located, unlocated = reconcile_parts(r, g, "report_number", "_location_number")
    joined = left_enrich(located, w, WEATHER_KEY, matched_as=MATCHED).unionByName(unlocated, allowMissingColumns=True)
    out = [
        "observed", "location_details", "county", "state", "season", "title", "latitude", "longitude",
        F.coalesce(format_day(F.col("timestamp")), F.col("_report_date")).alias("date"),
        F.coalesce(F.col("report_number"), F.col("_location_number")).alias("number"),
        F.coalesce(F.col("report_class"), F.col("_location_class")).alias("classification"),
        "hexid", *SIGHTINGS_WEATHER_COLUMNS,
    ]
    if keep_match_flag:
        out.append(F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED))
    if keep_month:
        located = F.coalesce("_located", F.lit(False))
        month = F.when(located, F.month("timestamp")).otherwise(month_number(F.col("_report_month")))
        out += [month.alias("month"), located.alias("located")]
    return joined.select(*out)


def locations_with_weather(geocoded: DataFrame, weather: DataFrame) -> DataFrame:
    """Every stored location with its day weather, exact cell and timestamp."""
    w = weather.select(*WEATHER_KEY, "temperature_high", "temperature_low", "precip_type", "conditions")
    g = geocoded.select("number", *WEATHER_KEY)
    return left_enrich(g, w, WEATHER_KEY, matched_as="matched").select(
        "number", *WEATHER_KEY, "matched", "temperature_high", "temperature_low", "precip_type", "conditions"
    )


# ---------------------------------------------------------------- summaries
def sightings_by_month(reports: DataFrame, geocoded: DataFrame, weather: DataFrame) -> DataFrame:
    """Sightings per state and calendar month, all years together.

    The month is that of the location's day, or the one a report without a location
    names; NULL if it names none.
    """
    return build_sightings(reports, geocoded, weather, keep_month=True).groupBy("state", "month").agg(
        F.count("*").alias("sightings"), F.count_if("located").alias("located"))


def sightings_by_state_season(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("state", "season", "classification").agg(
        F.count(F.lit(1)).alias("sightings"), F.count("latitude").alias("located")
    )


def weather_coverage_by_state(sightings_with_flag: DataFrame) -> DataFrame:
    return sightings_with_flag.groupBy("state").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count("latitude").alias("located"),
        F.count_if(F.col(MATCHED)).alias("with_weather"),
    )


def approx_distinct_cells_by_state(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cells per state, in one pass with partial
    aggregation (the sketch is merged across tasks, never the values)."""
    return sightings.groupBy("state").agg(
        F.approx_count_distinct("hexid", rsd).cast("double").alias("estimated_cells")
    )


def approx_temperature_quantiles(sightings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season, the 10th, 50th and 90th percentile of the day's high temperature
    from a mergeable quantile sketch (relative rank error about 1/accuracy)."""
    t = F.col("temperature_high")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return (
        sightings.where(t.isNotNull()).groupBy("season")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("season", "n", F.col("_q")[0].cast("float").alias("q10"),
                F.col("_q")[1].cast("float").alias("q50"), F.col("_q")[2].cast("float").alias("q90"))
    )


def sightings_per_cell(geocoded: DataFrame) -> DataFrame:
    return geocoded.groupBy("hexid").agg(
        F.count_distinct("number").alias("reports"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("timestamp").alias("days"),
        F.to_date(F.min("timestamp")).alias("first_day"),
        F.to_date(F.max("timestamp")).alias("last_day"),
    )


def top_cells_by_reports(geocoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cells with the most distinct report numbers (ties by hexid).

    The distinct count is planned as two partial aggregates (first on
    (hexid, number), then per cell), so a busy cell is pre-combined on the map
    side; only the top ``k`` rows reach the single final task.
    """
    counts = geocoded.where(F.col("hexid").isNotNull()).groupBy("hexid").agg(
        F.count_distinct("number").alias("reports")
    )
    order = [F.col("reports").desc(), F.col("hexid").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("rank"),
        "hexid", F.col("reports").cast("long").alias("reports"),
    )


def class_disagreements(reports: DataFrame, geocoded: DataFrame) -> DataFrame:
    r = reports.where(F.col("report_number").isNotNull() & F.col("report_class").isNotNull()).select(
        F.col("report_number").alias("number"), "report_class").distinct()
    g = geocoded.where(F.col("number").isNotNull() & F.col("classification").isNotNull()).select(
        "number", "classification").distinct()
    return r.join(g, "number").where(F.col("report_class") != F.col("classification")).select(
        "number", "report_class", "classification")


def reconcile_reports_locations(reports: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Per report number: stored report rows, stored location rows, and which exist."""
    r = reports.where(F.col("report_number").isNotNull()).groupBy(F.col("report_number").alias("number")).agg(
        F.count(F.lit(1)).alias("report_rows"))
    g = geocoded.where(F.col("number").isNotNull()).groupBy("number").agg(F.count(F.lit(1)).alias("location_rows"))
    j = r.join(g, "number", "full_outer")
    rr = F.coalesce("report_rows", F.lit(0)).cast("long")
    lr = F.coalesce("location_rows", F.lit(0)).cast("long")
    return j.select(
        "number", rr.alias("report_rows"), lr.alias("location_rows"),
        F.when((rr > 0) & (lr > 0), "both").when(rr > 0, "report_only").otherwise("location_only").alias("status"),
    )


# -------------------------------------------------------------------------- jobs
def _sightings(spark: SparkSession, data_dir: str, flag: bool = False) -> DataFrame:
    return build_sightings(
        load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"),
        build_weather(load(spark, data_dir, "weather_cache")), keep_match_flag=flag,
    )


def build_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29-column sightings table over the stored reports, locations and cache."""
    return _sightings(spark, data_dir).select(*SIGHTINGS_COLUMNS)


def locations_with_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations_with_weather(load(spark, data_dir, "geocoded"), build_weather(load(spark, data_dir, "weather_cache")))


def sightings_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = build_weather(load(spark, data_dir, "weather_cache"))
    return sightings_by_month(load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"), weather)


def sightings_by_state_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings_by_state_season(_sightings(spark, data_dir))


def weather_coverage_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_coverage_by_state(_sightings(spark, data_dir, flag=True))


def approx_distinct_cells_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_cells_by_state(_sightings(spark, data_dir))


def approx_temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_temperature_quantiles(_sightings(spark, data_dir))


def sightings_per_cell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings_per_cell(load(spark, data_dir, "geocoded"))


def top_cells_by_reports_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_cells_by_reports(load(spark, data_dir, "geocoded"), k)


def class_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_disagreements(load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"))


def reconcile_reports_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_reports_locations(load(spark, data_dir, "reports"), load(spark, data_dir, "geocoded"))


# --------------------------------------------------------------- reference SQL
def _weather_cte() -> str:
    from sightline.plans.weather import WEATHER_SQL

    return f"weather AS ({WEATHER_SQL})"


_SIGHTINGS_SELECT = """
SELECT r.observed, r.location_details, r.county, r.state, r.season, g.title, g.latitude, g.longitude,
       coalesce(strftime(g."timestamp", '%Y-%m-%d'), r.date) AS date,
       coalesce(r.report_number, g.number) AS number,
       coalesce(r.report_class, g.classification) AS classification,
       g.hexid, w.temperature_high, w.temperature_mid, w.temperature_low, w.dew_point, w.humidity,
       w.cloud_cover, w.moon_phase, w.precip_intensity, w.precip_probability, w.precip_type, w.pressure,
       w.summary, w.conditions, w.uv_index, w.visibility, w.wind_bearing, w.wind_speed,
       w.hexid IS NOT NULL AS matched
FROM reports r
FULL OUTER JOIN geocoded g ON r.report_number = g.number
LEFT JOIN weather w ON g.hexid = w.hexid AND g."timestamp" = w."timestamp"
"""

# The 29-column sightings table.
SIGHTINGS_SQL = f"WITH {_weather_cte()}, s AS ({_SIGHTINGS_SELECT}) SELECT * EXCLUDE (matched) FROM s"

# Every location with its day weather.
LOCATIONS_WITH_WEATHER_SQL = f"""
WITH {_weather_cte()}
SELECT g.number, g.hexid, g."timestamp", w.hexid IS NOT NULL AS matched,
       w.temperature_high, w.temperature_low, w.precip_type, w.conditions
FROM geocoded g LEFT JOIN weather w ON g.hexid = w.hexid AND g."timestamp" = w."timestamp"
"""

# Sightings per state, season and class, with how many have a location.
SIGHTINGS_BY_STATE_SEASON_SQL = f"""
WITH {_weather_cte()}, s AS ({_SIGHTINGS_SELECT})
SELECT state, season, classification, CAST(count(*) AS BIGINT) AS sightings,
       CAST(count(latitude) AS BIGINT) AS located
FROM s GROUP BY state, season, classification
"""

# Sightings per state with a location and with weather.
WEATHER_COVERAGE_BY_STATE_SQL = f"""
WITH {_weather_cte()}, s AS ({_SIGHTINGS_SELECT})
SELECT state, CAST(count(*) AS BIGINT) AS sightings, CAST(count(latitude) AS BIGINT) AS located,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS with_weather
FROM s GROUP BY state
"""

# Per cell: distinct reports, rows, distinct days and the day span.
SIGHTINGS_PER_CELL_SQL = """
SELECT hexid, CAST(count(DISTINCT number) AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT "timestamp") AS BIGINT) AS days,
       CAST(min("timestamp") AS DATE) AS first_day, CAST(max("timestamp") AS DATE) AS last_day
FROM geocoded GROUP BY hexid
"""

# The ten cells with the most distinct report numbers.
TOP_CELLS_BY_REPORTS_SQL = """
WITH c AS (SELECT hexid, count(DISTINCT number) AS reports FROM geocoded WHERE hexid IS NOT NULL GROUP BY hexid)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, hexid) AS INTEGER) AS rank, hexid,
       CAST(reports AS BIGINT) AS reports
FROM c ORDER BY reports DESC, hexid LIMIT 10
"""

# Numbers whose scraped class differs from the map's.
CLASS_DISAGREEMENTS_SQL = """
SELECT DISTINCT r.report_number AS number, r.report_class, g.classification
FROM reports r JOIN geocoded g ON r.report_number = g.number
WHERE r.report_class IS NOT NULL AND g.classification IS NOT NULL AND r.report_class <> g.classification
"""

# Per number: stored report rows, stored location rows and which exist.
RECONCILE_REPORTS_LOCATIONS_SQL = """
WITH r AS (SELECT report_number AS number, count(*) AS n FROM reports WHERE report_number IS NOT NULL GROUP BY 1),
     g AS (SELECT number, count(*) AS n FROM geocoded WHERE number IS NOT NULL GROUP BY 1)
SELECT coalesce(r.number, g.number) AS number, CAST(coalesce(r.n, 0) AS BIGINT) AS report_rows,
       CAST(coalesce(g.n, 0) AS BIGINT) AS location_rows,
       CASE WHEN r.n > 0 AND g.n > 0 THEN 'both' WHEN r.n > 0 THEN 'report_only' ELSE 'location_only' END AS status
FROM r FULL OUTER JOIN g ON r.number = g.number
"""
