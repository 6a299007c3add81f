"""Versioned merges: latest or earliest version per key, whole rows, ties and NULLs."""

from __future__ import annotations

import datetime as dt

from sightline.operators.merge import earliest_per_key, merge_versions

SCHEMA = "k long, v timestamp_ntz, a string, b string"


def t(day):
    return None if day is None else dt.datetime(2024, 1, day, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_wins_whole_row_and_keys_only_in_old_stay(spark):
    old = spark.createDataFrame([(1, t(1), "old", "x"), (2, t(1), "only-old", "y")], SCHEMA)
    new = spark.createDataFrame([(1, t(2), "new", None)], SCHEMA)
    got = rows(merge_versions(old, new, ["k"], "v"))
    assert got == [(1, t(2), "new", None), (2, t(1), "only-old", "y")]


def test_ties_null_versions_and_null_keys(spark):
    old = spark.createDataFrame([(1, t(3), "old", None), (None, t(1), "n1", None), (3, t(5), "dated", None)], SCHEMA)
    new = spark.createDataFrame([(1, t(3), "new", None), (None, t(2), "n2", None), (3, None, "undated", None)], SCHEMA)
    latest = rows(merge_versions(old, new, ["k"], "v", keep="latest"))
    assert latest == [(1, t(3), "new", None), (3, t(5), "dated", None), (None, t(2), "n2", None)]
    earliest = rows(merge_versions(old, new, ["k"], "v", keep="earliest"))
    assert earliest == [(1, t(3), "old", None), (3, t(5), "dated", None), (None, t(1), "n1", None)]


def test_first_run_deduplicates_and_merge_is_idempotent(spark):
    new = spark.createDataFrame([(1, t(1), "a", None), (1, t(1), "a", None), (1, t(2), "b", None)], SCHEMA)
    once = merge_versions(None, new, ["k"], "v")
    assert rows(once) == [(1, t(2), "b", None)]
    twice = merge_versions(once, new, ["k"], "v")
    assert rows(twice) == rows(once)


def test_result_ignores_partitioning(spark):
    data = [(i % 7, t(1 + i % 5), f"r{i}", str(i % 3)) for i in range(200)]
    a = spark.createDataFrame(data, SCHEMA).repartition(1)
    b = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(13)
    assert rows(earliest_per_key(a, ["k"], "v")) == rows(earliest_per_key(b, ["k"], "v"))


def test_plan_limits_each_key_group_on_both_sides_of_the_shuffle(spark):
    df = spark.createDataFrame([(1, t(1), "a", None)], SCHEMA)
    plan = merge_versions(df, df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # One group limit above the shuffle (final) and one below it (partial, map side).
    assert len(limits) == 2 and limits[0] < exchange < limits[1]
    assert "Partial" in lines[limits[1]]
