"""A refresh that stops anywhere resumes to the same tables, and a later one builds on it."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.plans import refresh
from sightline.plans.context import STORE_DIR_CONF, fresh_store, load

AS_OF = dt.datetime(2027, 1, 2, 3, 4, 5)
TABLES = ("reports", "geocoded", "weather_cache", "warehouse_checks")


def run(spark, tiny, store, **options):
    inputs = [load(spark, tiny, name) for name in ("site_pages", "map_archives", "weather_service")]
    refresh.run_full_refresh(store, *inputs, as_of=AS_OF, limit=5, **options)
    return {name: sorted(map(repr, store.read(name).collect())) for name in TABLES}


def test_stop_after_each_publish_resumes_to_the_same_tables(spark, tiny, monkeypatch):
    whole = run(spark, tiny, fresh_store(spark, tiny, "whole"))
    for step in ("merge_reports", "refresh_weather_cache"):
        store = fresh_store(spark, tiny, "stopped")
        mark = store.mark

        def stops(name, key):
            if name == "refresh_progress" and key.endswith(step):
                raise KeyboardInterrupt
            mark(name, key)

        monkeypatch.setattr(store, "mark", stops)
        with pytest.raises(KeyboardInterrupt):
            run(spark, tiny, store)
        monkeypatch.setattr(store, "mark", mark)
        assert run(spark, tiny, store) == whole


def test_a_run_in_between_does_not_hide_a_lost_merge(spark, tiny, monkeypatch):
    whole = run(spark, tiny, fresh_store(spark, tiny, "whole"))
    store = fresh_store(spark, tiny, "overtaken")

    def stops(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "merge_report_batch", stops)
        with pytest.raises(KeyboardInterrupt):
            run(spark, tiny, store)
    with store.as_run("another"):
        store.publish("reports", load(spark, tiny, "reports"))
    assert run(spark, tiny, store)["reports"] == whole["reports"]


def test_other_parameters_are_another_run(spark, tiny, tmp_path):
    store = fresh_store(spark, tiny, "trial")
    run(spark, tiny, store, trial=True)
    versions = store.version_count("reports")
    run(spark, tiny, store)
    assert store.version_count("reports") == versions + 1


def test_jobs_share_a_lasting_store(spark, tiny, tmp_path):
    spark.conf.set(STORE_DIR_CONF, str(tmp_path / "lasting"))
    try:
        first = refresh.run_full_refresh_job(spark, tiny, AS_OF, limit=2)
        assert first.count() > 0
        store = fresh_store(spark, tiny, "any")
        before = store.read("weather_cache").count()
        refresh.run_full_refresh_job(spark, tiny, AS_OF + dt.timedelta(days=1), limit=2)
        assert before <= store.read("weather_cache").count() <= before + 2
        assert load(spark, tiny, "reports").count() == store.read("reports").count()
    finally:
        spark.conf.unset(STORE_DIR_CONF)
