"""Versioned merges: keep one whole row per key, chosen by a version column.

Old and new batches are united by name and ranked per key with
``row_number() = 1``.  Spark plans this as a ``WindowGroupLimit`` on both sides
of the shuffle, so each map task forwards at most one row per key: a hot key
(even the NULL key, which forms one group) reaches the final task as at most
one row per map partition instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_COL = "_merge_source"


def union_all(old: DataFrame | None, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Append ``new`` to ``old`` by column name, keeping duplicates."""
    columns = columns or new.columns
    if old is None:
        return new.select(*columns)
    return old.select(*columns).unionByName(new.select(*columns))


def rank_versions(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_versions(
    old: DataFrame | None,
    new: DataFrame,
    keys: list[str],
    version: str,
    keep: str = "latest",
    tie: str | None = None,
    extra_order: list[Column] | None = None,
    flag_new: str | None = None,
) -> DataFrame:
    """Merge two batches of a versioned table, one whole row per key.

    keep: 'latest' keeps the greatest version, 'earliest' the smallest; a NULL
    version always loses and NULL keys form one group.  tie decides equal
    versions between the batches: 'new' (default for latest) or 'old'
    (default for earliest).  ``extra_order`` breaks remaining ties; by default
    all other columns are compared so that the result is deterministic and
    merging the same input again changes nothing.  ``flag_new`` names an
    optional boolean column telling whether the kept row came from ``new``.
    """
    if keep not in ("latest", "earliest"):
        raise ValueError("keep must be 'latest' or 'earliest'")
    tie = tie or ("new" if keep == "latest" else "old")
    columns = new.columns
    united = new.select(*columns, F.lit(True).alias(SOURCE_COL))
    if old is not None:
        united = old.select(*columns, F.lit(False).alias(SOURCE_COL)).unionByName(united)
    v = F.col(version)
    src = F.col(SOURCE_COL)
    order = [
        v.desc_nulls_last() if keep == "latest" else v.asc_nulls_last(),
        src.desc() if tie == "new" else src.asc(),
    ]
    if extra_order is None:
        extra_order = [F.col(c).asc_nulls_first() for c in columns if c not in keys and c != version]
    order += extra_order
    kept = rank_versions(united, keys, order)
    if flag_new:
        return kept.select(*columns, src.alias(flag_new))
    return kept.select(*columns)


def latest_per_key(df: DataFrame, keys: list[str], version: str, extra_order: list[Column] | None = None) -> DataFrame:
    """Collapse a table to its latest version per key (a merge with no new batch)."""
    return merge_versions(None, df, keys, version, keep="latest", extra_order=extra_order)


def earliest_per_key(df: DataFrame, keys: list[str], version: str, extra_order: list[Column] | None = None) -> DataFrame:
    """Collapse a table to its earliest version per key."""
    return merge_versions(None, df, keys, version, keep="earliest", extra_order=extra_order)
