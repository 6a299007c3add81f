"""The gated warehouse build publishes a model only after its checks pass.

The tables below are made up for the test: one clean report, its location and
one cached reply.
"""

from __future__ import annotations

import datetime as dt

from sightline.plans.warehouse import build_warehouse
from sightline.schemas import GEOCODED, REPORTS, WEATHER_CACHE
from sightline.sources.store import TableStore

NOON = dt.datetime(1998, 10, 3, 12)
DAY = {"tempmax": 61, "tempmin": 40, "temp": 50, "dew": 38, "humidity": 70, "cloudcover": 20, "precip": 0,
       "precipprob": 10, "description": "Clear.", "conditions": "Clear", "visibility": 9, "winddir": 270,
       "windspeed": 8}


def _store(spark, tmp_path, with_moon: bool) -> TableStore:
    import json

    store = TableStore(spark, str(tmp_path / ("moon" if with_moon else "nomoon")))
    report = {c: None for c in REPORTS.names}
    report.update(season="Fall", state="North", county="Pine County", report_number=101, report_class="Class B",
                  pulled_datetime=dt.datetime(2024, 3, 1, 8))
    store.publish("reports", spark.createDataFrame([tuple(report[c] for c in REPORTS.names)], REPORTS))
    store.publish("geocoded", spark.createDataFrame(
        [(101, "Report 101: Tracks", "Class B", NOON, 46.5, -121.25, "cell-1", dt.date(2024, 3, 2))], GEOCODED))
    day = dict(DAY, moonphase=0.5) if with_moon else DAY
    store.publish("weather_cache", spark.createDataFrame(
        [("cell-1", NOON, dt.date(2024, 3, 3), json.dumps({"days": [day]}))], WEATHER_CACHE))
    return store


def test_failing_model_checks_stop_before_publishing(spark, tmp_path):
    store = _store(spark, tmp_path, with_moon=False)
    rows = build_warehouse(store).collect()
    stages = {r.stage for r in rows}
    assert stages == {"sources", "weather"} and len(rows) == 23 + 22
    assert [r.column_name for r in rows if not r.passed] == ["moon_phase"]
    assert not store.has("weather") and not store.has("sightings")


def test_passing_checks_publish_both_models(spark, tmp_path):
    store = _store(spark, tmp_path, with_moon=True)
    rows = build_warehouse(store).collect()
    assert len(rows) == 23 + 22 + 2 and all(r.passed for r in rows)
    assert store.read("weather").count() == 1
    sighting = store.read("sightings").first()
    assert (sighting.number, sighting.date, sighting.moon_phase) == (101, "1998-10-03", 0.5)
