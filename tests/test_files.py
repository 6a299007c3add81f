"""CSV and JSON lines keep every value exactly; a store publishes atomically."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.sources import files
from sightline.sources.store import TableStore

SCHEMA = "id long, s string, f float, t timestamp_ntz"
# Made-up values chosen to break naive CSV handling.
HARD = [
    (1, 'quote " and ""double""', 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, "comma, and\nnewline\r\nand CRLF", 0.1, None),
    (3, "  padded  ", 3.4028235e38, dt.datetime(1969, 12, 31, 23, 59, 59)),
    (4, "", None, None),
    (5, None, -0.0, None),
    (6, "back\\slash  nbsp café \U0001f600 \t tab", 7.0, None),
    (7, "\u0001 control", 1e-7, None),
]


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(HARD, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    assert as_set(files.read_csv(spark, path, df.schema)) == as_set(df)


def test_csv_reads_columns_by_header_name(spark, tmp_path):
    df = spark.createDataFrame(HARD, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df.select("t", "s", "f", "id"), path)
    assert as_set(files.read_csv(spark, path, df.schema)) == as_set(df)


def test_one_csv_file_is_written_and_read_by_many_tasks(spark, tmp_path):
    df = spark.createDataFrame(HARD * 3, SCHEMA).repartition(5)
    ranges = files.write_one_csv(df, str(tmp_path / "one"), "all.csv")
    got = files.read_csv_ranges(spark, str(tmp_path / "one" / "all.csv"), df.schema, ranges)
    assert len(ranges) > 1 and got.rdd.getNumPartitions() > 1
    assert as_set(got) == as_set(df) == as_set(files.read_csv(spark, str(tmp_path / "one"), df.schema))
    assert sorted(p.name for p in (tmp_path / "one").iterdir() if p.name[0] != ".") == ["_SUCCESS", "all.csv"]
    empty = files.write_one_csv(df.limit(0), str(tmp_path / "none"), "all.csv")
    assert files.read_csv_ranges(spark, str(tmp_path / "none" / "all.csv"), df.schema, empty).count() == 0


def test_ndjson_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(HARD, SCHEMA)
    path = str(tmp_path / "json")
    files.write_ndjson(df, path)
    assert as_set(files.read_ndjson(spark, path, df.schema)) == as_set(df)


def test_store_publishes_versions_and_survives_a_failed_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    store.publish("t", first)
    # Replace the table by a query over itself.
    store.publish("t", store.read("t").selectExpr("k + 1 AS k", "v"))
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "a")]
    boom = spark.range(3).selectExpr("CAST(id AS long) AS k", "CAST(raise_error('fail mid-write') AS string) AS v")
    with pytest.raises(Exception):
        store.publish("t", boom)
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "a")]
    assert store.version_count("t") == 2
