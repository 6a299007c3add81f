"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links`` (``a``, ``b``).

    Each round links the larger neighbours of a node, then the smaller ones, to the
    smallest node known around it, until nothing changes.  A chain of links shortens
    by more than half, so the rounds grow with the logarithm of its length.  Neighbours
    are never gathered in one row, and every round starts from a checkpoint.
    """
    work_root(links.sparkSession)  # names the checkpoint folder where none is set
    alone = links.where("a = b").select(F.col("a").alias("node")).distinct()
    edges = _downward(links)
    before, now = None, _fingerprint(edges)
    while now != before:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both_ways.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both_ways.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct().checkpoint(eager=True)
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(below, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _downward(smaller.unionByName(below.withColumnRenamed("low", "b")))
        before, now = now, _fingerprint(edges)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = found.unionByName(roots)
    return found.unionByName(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))


def _downward(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, from the larger to the smaller."""
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.distinct().checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
