"""Operators that jobs reach only indirectly: live-client fetch, inferred JSON,
union and link slicing."""

from __future__ import annotations

import datetime as dt

from sightline.operators.fetch import fetch_with_client, replies_to_cache_rows
from sightline.operators.merge import union_all
from sightline.sources.files import scan_json_inferred

NOON = dt.datetime(2001, 5, 4, 12)


def made_up_client(row):
    """A stand-in for a live weather service: answers by cell name."""
    if row["hexid"] == "timeout":
        return None, None
    if row["hexid"] == "broken":
        return 500, "server error"
    return 200, '{"days": [{"tempmax": %d}]}' % len(row["hexid"])


def test_live_client_is_called_once_per_key_and_replies_are_stored(spark):
    keys = spark.createDataFrame([(h, NOON) for h in ["a", "bb", "broken", "timeout"]],
                                 "hexid string, timestamp timestamp_ntz")
    fetched = fetch_with_client(keys, made_up_client, partitions=3, keys=["hexid", "timestamp"])
    got = {r.hexid: (r.status, r.body) for r in fetched.collect()}
    assert got == {"a": (200, '{"days": [{"tempmax": 1}]}'), "bb": (200, '{"days": [{"tempmax": 2}]}'),
                   "broken": (500, "server error"), "timeout": (None, None)}
    stored = {r.hexid: r.data for r in replies_to_cache_rows(fetched, ["hexid", "timestamp"], dt.date(2024, 1, 1)).collect()}
    assert stored == {"a": '{"days": [{"tempmax": 1}]}', "bb": '{"days": [{"tempmax": 2}]}', "broken": None}


def test_inferred_json_scan_reads_lines_and_arrays(spark, tmp_path):
    lines = tmp_path / "lines.json"
    lines.write_text('{"YEAR": "1994", "REPORT_NUMBER": 7}\n{"YEAR": "2001"}\n')
    df = scan_json_inferred(spark, str(lines))
    assert sorted((r.YEAR, r.REPORT_NUMBER) for r in df.collect()) == [("1994", 7), ("2001", None)]
    array = tmp_path / "array.json"
    array.write_text('[{"a": 1}, {"a": 2}]')
    assert sorted(r.a for r in scan_json_inferred(spark, str(array), multi_line=True).collect()) == [1, 2]


def test_union_keeps_duplicates_by_name(spark):
    old = spark.createDataFrame([(1, "x")], "k long, v string")
    new = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k long")
    assert sorted(tuple(r) for r in union_all(old, new, ["k", "v"]).collect()) == [(1, "x"), (1, "x"), (2, "y")]
    assert union_all(None, new).count() == 2
