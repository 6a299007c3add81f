"""Plan shapes the design relies on: anti joins, no Python in the flagship,
one JSON parse per row, and pruned scans."""

from __future__ import annotations

from sightline.plans import sightings, weather
from sightline.plans.context import load


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_keys_is_an_anti_join(spark, tiny):
    plan = physical(weather.missing_weather_keys_job(spark, tiny))
    assert "LeftAnti" in plan


def test_flagship_runs_without_python_and_prunes_columns(spark, tiny):
    df = sightings.build_sightings_job(spark, tiny)
    plan = physical(df)
    assert "Python" not in plan and "MapInArrow" not in plan and "ArrowEval" not in plan
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    report_scan = [s for s in scans if "reports.parquet" in s]
    assert report_scan and all("nearest_town" not in s for s in report_scan)


def test_weather_parses_each_payload_once(spark, tiny):
    plan = physical(weather.build_weather_job(spark, tiny))
    assert plan.count("from_json(") == 3  # once for its values, twice to see that it is one object
    scan = [line for line in plan.split("\n") if "FileScan" in line and "weather_cache" in line]
    assert scan and "IsNotNull(data)" in scan[0]


def test_stored_tables_load_with_declared_types(spark, tiny):
    assert dict(load(spark, tiny, "geocoded").dtypes)["extraction_date"] == "date"
    assert dict(load(spark, tiny, "reports").dtypes)["pulled_datetime"] == "timestamp_ntz"
