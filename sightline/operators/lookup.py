"""Keyed lookups: cache misses, reconciling two sources, and enrichment joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def missing_keys(wanted: DataFrame, cache: DataFrame | None, keys: list[str], count_as: str | None = None) -> DataFrame:
    """Distinct non-NULL key tuples of ``wanted`` that have no row in ``cache``.

    Any cache row counts as present, a stored failure included.  Written as a
    left anti join (Spark keeps a left join plus IS NULL filter as an outer join).
    With ``count_as``, the number of ``wanted`` rows using each key is added; the
    count is a partial aggregate, so a hot key is pre-combined before the shuffle.
    """
    present = wanted.where(_not_null(keys))
    if count_as:
        distinct = present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    else:
        distinct = present.select(*keys).distinct()
    if cache is None:
        return distinct
    return distinct.join(cache.select(*keys), keys, "left_anti")


def full_outer_reconcile(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """All rows of ``reconcile_parts``: a full outer join on the two keys."""
    with_right, left_only = reconcile_parts(left, right, left_key, right_key)
    return with_right.unionByName(left_only, allowMissingColumns=True).select(*left.columns, *right.columns)


def reconcile_parts(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
) -> tuple[DataFrame, DataFrame]:
    """(rows with a right side, left-only rows) of a full outer join on ``left_key = right_key``; NULL keys never match.

    Written as inner join + left-only rows + right-only rows.  The result is the
    same multiset, but every part is a join kind whose skewed partitions AQE
    splits (it cannot split a full outer join), so one hot key does not end up
    in a single task.  The price is shuffle volume: each side is shuffled for the
    inner join and again as the preserved side of its anti join (the other side
    of an anti join contributes its key column only).  Rows with a NULL key
    cannot match; they are appended without any shuffle.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    lnn, rnn = left.where(lk.isNotNull()), right.where(rk.isNotNull())
    left_nulls = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns]
    both = lnn.join(rnn, lk == rk, "inner").select(*left.columns, *right.columns)
    left_only = lnn.join(rnn.select(rk.alias("_rk")), lk == F.col("_rk"), "left_anti").unionByName(
        left.where(lk.isNull()))
    right_only = rnn.join(lnn.select(lk.alias("_lk")), rk == F.col("_lk"), "left_anti").unionByName(
        right.where(rk.isNull()))
    return both.unionByName(right_only.select(*left_nulls, *right.columns)), left_only


def left_enrich(df: DataFrame, lookup: DataFrame, keys: list[str], matched_as: str | None = None) -> DataFrame:
    """Left join of ``df`` with ``lookup`` on exactly equal keys; NULL keys never match.

    AQE's skew join splits an oversized partition of ``df`` (a hot key, or the
    rows with NULL keys, which all hash to one partition) across tasks.
    """
    extra = [c for c in lookup.columns if c not in keys]
    lk = lookup
    if matched_as:
        lk = lookup.withColumn(matched_as, F.lit(True))
        extra = extra + [matched_as]
    out = df.join(lk, keys, "left").select(*df.columns, *extra)
    if matched_as:
        out = out.withColumn(matched_as, F.coalesce(F.col(matched_as), F.lit(False)))
    return out
