"""Where a job reads its inputs and publishes its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.session import new_run_dir
from sightline.sources.store import TableStore
from sightline.sources.tables import read_table


STORE_DIR_CONF = "sightline.store.dir"


def fresh_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """The store of a job, seeded with the tables of ``data_dir``.

    With ``sightline.store.dir`` set it lies there and lasts: each job builds on the
    tables that the last one published, and a stopped job resumes.  Otherwise every
    job gets a new one in the shared work folder, so runs never see each other.
    """
    lasting = spark.conf.get(STORE_DIR_CONF, None)
    return TableStore(spark, lasting or new_run_dir(spark, label), seed_dir=data_dir)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as the lasting store has published it, else as ``data_dir`` holds it."""
    lasting = spark.conf.get(STORE_DIR_CONF, None)
    if lasting and (store := TableStore(spark, lasting)).has(name):
        return store.read(name)
    return read_table(spark, data_dir, name)
