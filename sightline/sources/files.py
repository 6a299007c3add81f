"""CSV and JSON-lines files that round-trip every value exactly.

CSV defaults lose information: they trim spaces, escape quotes with a
backslash, split quoted line breaks on read and read ``""`` as NULL.  These
options write quotes RFC 4180 style (doubled), keep padding, read multi-line
records, and tell NULL (an unquoted empty field) from the empty string (a
quoted ``""``) by giving the reader a fresh random NULL marker.  Columns
are read as text by header name and then cast, so types are never inferred and
a column's position in the file does not matter.
"""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _NTZ_FORMAT,
    "timestampFormat": _LTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def _cast_text(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(_NTZ_FORMAT))
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(c, _LTZ_FORMAT)
    return c.cast(dtype)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV written by ``write_csv``.

    With a schema, columns are taken by header name and cast to their declared
    types (a text that does not fit fails the job); without one, every column is
    text.
    """
    # The marker stands for NULL, so it must be a text that no value can equal.
    raw = spark.read.options(**CSV_READ_OPTIONS, nullValue=f"null-{uuid.uuid4()}").csv(path)
    if schema is None:
        return raw
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select([_cast_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


# Where the records of each part of a file lie: first byte and number of bytes.
Ranges = list[tuple[int, int]]
COPY_BYTES = 8 << 20
PART_ROWS = 20_000  # a part is parsed in memory


def write_one_csv(df: DataFrame, folder: str, name: str) -> Ranges:
    """Write ``df`` as the single headed file ``name`` of the new ``folder``, by many tasks at once.

    Every task writes its rows to a part; then the parts are copied side by side into the
    file, each to its own place.  This needs a folder that all machines mount under the same
    path.  Returns the range of each part, which holds whole records, for ``read_csv_ranges``.
    """
    spark, parts = df.sparkSession, f"{folder}/_parts"
    df.write.options(**{**CSV_WRITE_OPTIONS, "header": "false", "maxRecordsPerFile": PART_ROWS}).csv(parts)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    local = hadoop_path(folder).toUri().getPath()
    sizes = [(e.path, e.stat().st_size) for e in os.scandir(f"{local}/_parts") if e.name.endswith(".csv")]

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    target = f"{local}/{name}"
    with open(target, "xb") as file:
        file.write(header.getvalue().encode())
        at = file.tell()
    places, ranges = [], []
    for path, size in sorted(sizes):
        if size:
            places.append((path, at))
            ranges.append((at, size))
            at += size

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open(row["path"], "rb") as part, open(target, "r+b") as file:
                    file.seek(row["at"])
                    while block := part.read(COPY_BYTES):
                        file.write(block)
            yield batch.select(["at"])

    if places:
        todo = spark.createDataFrame(places, "path string, at long").repartitionByRange(len(places), "at")
        todo.mapInArrow(copy, "at long").agg(F.count("*")).first()
    fs.delete(hadoop_path(parts), True)
    fs.create(hadoop_path(f"{folder}/_SUCCESS"), True).close()
    return ranges


def read_csv_ranges(spark: SparkSession, path: str, schema: T.StructType, ranges: Ranges) -> DataFrame:
    """Read the file that ``write_one_csv`` wrote with ``schema``, one task per range.

    Values may hold line breaks, so without the ranges only one task could read the file.
    """
    names, local = schema.names, spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import csv as arrow_csv

        for batch in batches:
            for row in batch.to_pylist():
                with open(local, "rb") as file:
                    file.seek(row["at"])
                    records = file.read(row["size"])
                yield from arrow_csv.read_csv(
                    pa.BufferReader(records), arrow_csv.ReadOptions(column_names=names, block_size=max(len(records), 1)),
                    arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                    arrow_csv.ConvertOptions(column_types={n: pa.string() for n in names}, null_values=[""],
                                             strings_can_be_null=True, quoted_strings_can_be_null=False),
                ).to_batches(max_chunksize=10_000)

    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    where = spark.createDataFrame(ranges, "at long, size long").repartitionByRange(max(len(ranges), 1), "at")
    found = spark.read.format("binaryFile").load(path).select("length")  # the content is not read here
    rows = where.join(F.broadcast(found), F.col("at") < F.col("length")).select("at", "size").mapInArrow(read, text)
    return rows.select([_cast_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


_WHOLE_NUMBER = r"-?(0|[1-9][0-9]*)"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# From the narrowest type to the widest: its name, and the form its values have in text.
_TYPE_FORMS = [
    ("bigint", _WHOLE_NUMBER),
    ("double", _WHOLE_NUMBER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"),
    ("date", _DAY),
    ("timestamp_ntz", _DAY + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}"),
]


def infer_types(raw: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of NULLs of every column of a table of text.

    All values count, in one pass over the table.  A column gets the narrowest type that
    keeps every value: numbers with superfluous zeros in front (``007``), padded values
    and empty text stay text, and so does a column without values.
    """
    found = []
    for i, name in enumerate(raw.columns):
        value = F.col(f"`{name.replace('`', '``')}`")
        found += [F.count(F.lit(1)).alias(f"rows{i}"), F.count(value).alias(f"values{i}")]
        for type_name, form in _TYPE_FORMS:
            typed = value.try_cast(type_name)
            real = typed.isNotNull() & (F.abs(typed) < float("inf") if type_name == "double" else F.lit(True))
            found.append(F.count_if(value.rlike(rf"\A{form}\z") & real).alias(f"{type_name}{i}"))
    counts = raw.agg(*found).first()
    types = []
    for i, name in enumerate(raw.columns):
        values = counts[f"values{i}"]
        fitting = [t for t, _ in _TYPE_FORMS if values and counts[f"{t}{i}"] == values]
        types.append((name, fitting[0] if fitting else "string", counts[f"rows{i}"] - values))
    return types


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists", keep_nulls: bool = False) -> None:
    """One JSON object per line; NULL fields are left out unless ``keep_nulls``."""
    (df.write.mode(mode)
     .option("ignoreNullFields", "false" if keep_nulls else "true")
     .option("timestampNTZFormat", _NTZ_FORMAT)
     .option("encoding", "UTF-8")
     .json(path))


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines into a declared schema (absent keys and JSON null give NULL)."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", _NTZ_FORMAT)
            .option("mode", "FAILFAST")
            .json(path))


def scan_json_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read JSON with an inferred schema (legacy exports); ``multi_line`` for one
    top-level array per file."""
    return spark.read.option("multiLine", str(multi_line).lower()).json(path)
