"""Call budgets: choose the first ``limit`` pending keys of a run, in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def take_budget(keys: DataFrame, order: list[str], limit: int) -> DataFrame:
    """The first ``limit`` rows of ``keys`` in ascending ``order``, with their rank
    (1-based) and ``limit_reached`` (true on every row when more keys are pending).

    Only ``limit + 1`` rows ever leave the map side (a top-k,
    ``TakeOrderedAndProject``); the flag is computed over those, so no full count
    or global sort of the pending keys is needed.  The budget is a daily call
    quota, so ``limit`` is small by nature.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    sort = [F.col(c).asc_nulls_last() for c in order]
    head = keys.orderBy(*sort).limit(limit + 1)
    w_all = Window.partitionBy(F.lit(0))
    ranked = (
        head.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*sort)).cast("int"))
        .withColumn("limit_reached", F.count(F.lit(1)).over(w_all) > F.lit(limit))
    )
    return ranked.where(F.col("rank") <= limit)


def deal_budgets(keys: DataFrame, order: list[str], limit: int, first_run: int = 1) -> DataFrame:
    """Every row of ``keys`` with the ``run`` (from ``first_run``) that takes it when each run takes the next
    ``limit`` in ascending ``order``, and with the rank and ``limit_reached`` of that run's ``take_budget``.

    The keys are sorted once, in parallel; a row's place is its place in its partition
    plus the rows of the partitions before.
    """
    if limit < 1:
        raise ValueError("limit must be >= 1")
    place = F.monotonically_increasing_id()  # the partition above 33 bits, the row in it below
    placed = keys.orderBy(*[F.col(c).asc_nulls_last() for c in order]).select(
        *keys.columns, F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_place")).checkpoint(eager=True)
    # One row per partition.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.partitionBy(F.lit(0))
    before = parts.select("_part", (F.sum("_rows").over(everything.orderBy("_part")) - F.col("_rows")).alias("_before"),
                          F.sum("_rows").over(everything).alias("_all"))
    at = F.col("_before") + F.col("_place")
    run = F.floor(at / limit)  # from 0
    return placed.join(F.broadcast(before), "_part").select(
        *keys.columns, (run + first_run).cast("int").alias("run"), (at % limit + 1).cast("int").alias("rank"),
        ((run + 1) * limit < F.col("_all")).alias("limit_reached"))
