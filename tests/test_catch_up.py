"""A backlog worked off run by run ends where one merge of everything does, stops or not."""

from __future__ import annotations

import pytest

from sightline.plans.catch_up import catch_up_refreshes
from sightline.plans.context import fresh_store, load
from sightline.plans.reports import merge_reports, scan_report_lines


def test_runs_end_like_one_merge_and_resume_after_a_stop(spark, tiny, monkeypatch):
    batches, archives = load(spark, tiny, "report_batches"), load(spark, tiny, "map_archives")
    whole = fresh_store(spark, tiny, "whole")
    log = sorted(map(tuple, catch_up_refreshes(whole, batches, archives).collect()))
    rows, _ = scan_report_lines(batches)
    everything = merge_reports(load(spark, tiny, "reports"), rows)
    keys = lambda df: sorted((r.report_number or 0, str(r.pulled_datetime)) for r in df.collect())
    assert keys(whole.read("reports")) == keys(everything)
    assert len(log) == 2 * archives.selectExpr("date(fetched_at)").distinct().count()
    last = {name: count for _, name, _, _, count in log}
    assert last == {name: whole.read(name).count() for name in ("reports", "geocoded")}

    store = fresh_store(spark, tiny, "stopped")
    publish, published = store.publish, []

    def stops(name, df):
        published.append(name)
        if published.count("geocoded") == 2:
            raise KeyboardInterrupt
        return publish(name, df)

    monkeypatch.setattr(store, "publish", stops)
    with pytest.raises(KeyboardInterrupt):
        catch_up_refreshes(store, batches, archives)
    monkeypatch.setattr(store, "publish", publish)
    assert sorted(map(tuple, catch_up_refreshes(store, batches, archives).collect())) == log


def test_late_lines_are_merged_once(spark, tiny):
    batches, archives = load(spark, tiny, "report_batches"), load(spark, tiny, "map_archives")
    store = fresh_store(spark, tiny, "late")
    catch_up_refreshes(store, batches.where("line_id % 7 <> 0"), archives)
    versions = store.version_count("reports")
    catch_up_refreshes(store, batches, archives)
    rows, _ = scan_report_lines(batches)
    keys = lambda df: sorted((r.report_number or 0, str(r.pulled_datetime)) for r in df.collect())
    assert keys(store.read("reports")) == keys(merge_reports(load(spark, tiny, "reports"), rows))
    assert store.version_count("reports") == versions + 1
    catch_up_refreshes(store, batches, archives)
    assert store.version_count("reports") == versions + 1
