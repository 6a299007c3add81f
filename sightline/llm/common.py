"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import new_run_dir
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """Identify a row by its id and content.

    Rows with equal keys have equal content and so equal results, which keeps
    repeated ids with different texts apart without numbering the rows.  NULLs
    inside the key compare as equal.
    """
    return F.struct(*[F.col(c) for c in columns[:-1]], F.xxhash64(F.col(columns[-1])).alias("content"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then start from files that survive lost executors, and work
    that several of them need is done once.
    """
    return save_at(df, new_run_dir(df.sparkSession, label))


def save_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_a_while(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``save``, for a large table of which nothing is read after the block."""
    path = new_run_dir(df.sparkSession, label)
    yield save_at(df, path)
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes.

    A longer single text forms a slice of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
