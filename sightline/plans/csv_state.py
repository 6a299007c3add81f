"""Take over tables that an installation keeps as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.context import fresh_store
from sightline.plans.refresh import published_tables
from sightline.schemas import A_AND_G_COLUMN, A_AND_G_KEY, GEOCODED, REPORTS, WEATHER_CACHE
from sightline.sources.files import infer_types, read_csv
from sightline.sources.store import TableStore

STATE_TABLES = {"reports": REPORTS, "geocoded": GEOCODED, "weather_cache": WEATHER_CACHE}


def adopt_csv_state(store: TableStore, csv_dir: str) -> None:
    """Publish ``{csv_dir}/{reports,geocoded,weather_cache}.csv`` as the stored tables.

    Columns are found by header name and take their declared types.  Times may end
    in ``Z``, which is dropped without shifting them.
    """
    for name, schema in STATE_TABLES.items():
        raw = read_csv(store.spark, f"{csv_dir}/{name}.csv")
        if A_AND_G_KEY in raw.columns:
            raw = raw.withColumnRenamed(A_AND_G_KEY, A_AND_G_COLUMN)
        columns = [
            (F.regexp_replace(f.name, "Z$", "") if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name))
            .cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        store.publish(name, raw.select(*columns))


def adopt_csv_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV tables of ``data_dir`` as stored tables; returns their row counts."""
    store = fresh_store(spark, data_dir, "csv-state")
    adopt_csv_state(store, data_dir)
    return published_tables(store)


COLUMN_TYPES = "table_name string, position int, column_name string, type string, nulls bigint"


def adopt_unknown_csv(store: TableStore, files: dict[str, str]) -> DataFrame:
    """Publish headed CSV files, given by table name, whose column types nobody declared.

    Each column takes the narrowest type that fits all its values.  Returns one row per
    table and column with the type found and the number of NULLs.
    """
    columns = []
    for table, path in files.items():
        raw = read_csv(store.spark, path)
        types = infer_types(raw)
        typed = [F.col(f"`{name.replace('`', '``')}`").cast(kind).alias(name) for name, kind, _ in types]
        store.publish(table, raw.select(*typed))
        columns += [(table, i, *found) for i, found in enumerate(types, 1)]
    return store.spark.createDataFrame(columns, COLUMN_TYPES)
