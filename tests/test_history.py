"""Versions of a table: their log, their numbers and the table at any moment."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from sightline.plans.context import fresh_store, load
from sightline.plans.history import publish_by_day, table_as_of, table_as_of_job
from sightline.plans.reports import merge_reports, scan_report_lines

DAY = dt.timedelta(days=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_table_at_any_moment(spark, tiny):
    store = fresh_store(spark, tiny, "history")
    batches = load(spark, tiny, "report_batches")
    publish_by_day(store, batches)
    lines, _ = scan_report_lines(batches)
    versions = store.versions("reports")
    days = sorted({r.pulled_datetime.date() for r in lines.collect() if r.pulled_datetime})
    assert [v.run for v in versions] == ["scrape-undated", *[f"scrape-{d}" for d in days]]
    assert [v.published_at.date() for v in versions[1:]] == [d + DAY for d in days]
    stored = load(spark, tiny, "reports")
    for i, day in enumerate(days):
        so_far = merge_reports(stored, lines.where(f"pulled_datetime is null or pulled_datetime < date'{day + DAY}'"))
        for moment in (versions[i + 1].published_at, versions[i + 1].published_at + DAY / 2):
            found = table_as_of(store, "reports", moment)
            if moment < (versions[i + 2].published_at if i + 2 < len(versions) else dt.datetime.max):
                assert {r.version for r in found.collect()} == {i + 1}
                keys = ["report_number", "pulled_datetime"]
                assert rows(found.select(*keys)) == rows(so_far.select(*keys))
    assert {r.version for r in table_as_of(store, "reports", dt.datetime(1900, 1, 1)).collect()} == {0}
    found = table_as_of_job(spark, tiny, versions[-1].published_at)
    assert found.count() == store.read("reports").count()


def test_writers_never_share_a_number(spark, tiny):
    one, two = fresh_store(spark, tiny, "shared"), None
    two = type(one)(spark, one.root)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: (one, two)[i % 2].publish("numbers", spark.range(i)), range(12)))
    assert [v.number for v in one.versions("numbers")] == list(range(1, 13))


def test_only_own_old_versions_are_removed(spark, tiny):
    one = fresh_store(spark, tiny, "removal")
    two = type(one)(spark, one.root)
    for i, store in enumerate((one, two, one, one)):
        store.publish("numbers", spark.range(i))
    assert one.remove_versions_before("numbers", 9) == [1, 3]
    assert [v.number for v in one.versions("numbers")] == [2, 4]
    assert one.read("numbers").count() == 3
    one.publish("numbers", spark.range(9))
    assert one.versions("numbers")[-1].number == 5
