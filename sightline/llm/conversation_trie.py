"""Merge conversations into a trie of shared beginnings, with totals for every subtree.

A node stands for one distinct sequence of first turns; the conversations that start
with it are its members.  The root, of no turns, has them all.  Training a model on the
trie instead of the conversations saves every repetition of a shared beginning.

1. Turns are numbered within their conversation and cut into bands of ``BAND`` depths.
   The name of a node combines 128 bits of hash of every turn up to it.
2. Each node adds its figures to its ancestors within its own band, at most ``BAND`` of
   them, which it finds on the path of its smallest member.
3. The first nodes of the bands form a trie of their own, ``BAND`` times less deep, which
   is totalled in the same way.  Each of its totals is then added to the nodes of the band
   above.  So long conversations cost neither long lists of ancestors nor many rounds.

NULL roles and texts count as empty.  Turns are taken in the order of ``turn`` (NULL
first), ties by role and text; repeated rows are turns of their own.  Rows without a
``conv_id`` belong to no conversation and are left out.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import save
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

BAND = 32
TURNS_BLOCK_BITS, IDS_BLOCK_BITS = 10, 8


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of every turn, NULLs as empty text.

    Turns are counted in blocks of near ``turn`` values first, so that one huge
    conversation is not numbered by a single task.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.shiftright("turn", TURNS_BLOCK_BITS).alias("block"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").count().withColumn("before", F.sum("count").over(earlier))
    later = blocks.filter("before > 0").select("conv_id", F.col("block").alias("later"), "before")
    nth = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    numbered = turns.withColumn("nth", nth).join(later.withColumnRenamed("later", "block"), ["conv_id", "block"], "left")
    return numbered.select("conv_id", (F.col("nth") + F.coalesce("before", F.lit(0))).alias("depth"), "role", "text")


def _xor_up_to(i: Column, part: str) -> Column:
    return F.aggregate(F.slice("turns", 1, i + 1), F.col(f"{part}_before"), lambda x, turn: x.bitwiseXOR(turn[part]))


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, one row per band: ``conv_id``, ``band``, ``path``, ``ends``.

    Each step of ``path`` has ``depth``, ``node``, ``parent`` and ``chars``.  ``ends``
    marks the band in which the conversation ends.
    """
    root = members.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")])
    hashed = turns.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.xxhash64("depth", "role", "text").alias("a"),
        F.xxhash64("text", "role", "depth").alias("b"), F.length("text").cast("long").alias("chars"),
    )
    bands = root.unionByName(hashed).groupBy("conv_id", F.expr(f"depth div {BAND}").alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy("band")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = bands.select(
        "conv_id", "band", "turns", F.lead("band").over(order).isNull().alias("ends"),
        *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")],
    )
    named = placed.withColumn("names", F.transform("turns", lambda _, i: F.struct(
        _xor_up_to(i, "a").alias("a"), _xor_up_to(i, "b").alias("b")
    )))
    above = F.struct(F.col("a_before").alias("a"), F.col("b_before").alias("b"))
    step = lambda turn, i: F.struct(
        turn["depth"].alias("depth"), F.get("names", i).alias("node"),
        F.when(turn["depth"] > 0, F.coalesce(F.get("names", i - 1), above)).alias("parent"), turn["chars"].alias("chars"),
    )
    return named.select("conv_id", "band", F.transform("turns", step).alias("path"), "ends")


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over the subtree of every node.

    ``nodes`` has the node's own figures, its ``depth`` and a member, ``conv_id``;
    ``paths`` has the ``names`` of the nodes that the members pass in each band.
    """
    own_band = nodes.withColumn("band", F.expr(f"depth div {BAND}")).join(paths, ["conv_id", "band"])
    up_to = F.slice("names", 1, (F.col("depth") % BAND + 1).cast("int"))
    inside = _add_up(own_band.select(F.explode(up_to).alias("node"), "n_leaves", "saved_tokens"))
    if deepest < BAND:
        return inside
    inside = save(inside, "band-totals")
    tops = nodes.filter(F.col("depth") % BAND == 0).select("node", "conv_id", F.expr(f"depth div {BAND}").alias("depth"))
    steps = F.sort_array(F.collect_list(F.struct("band", F.get("names", F.lit(0)).alias("node"))))
    coarse = paths.groupBy("conv_id", F.expr(f"band div {BAND}").alias("coarse")).agg(steps["node"].alias("names"))
    totals = _subtree_totals(tops.join(inside, "node"), coarse.withColumnRenamed("coarse", "band"), deepest // BAND)
    passed_up = tops.filter("depth > 0").join(totals, "node").withColumn("band", F.col("depth") - 1)
    above = passed_up.join(paths, ["conv_id", "band"]).select(F.explode("names").alias("node"), "n_leaves", "saved_tokens")
    return _add_up(inside.unionByName(above))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in blocks first; the blocks of a node then stream through one hash,
    so no list of ids is ever held whole.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node", F.shiftright("conv_id", IDS_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            found: list[tuple] = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")]):
                if (a, b) == current:
                    digest.update(b",")
                else:
                    if current:
                        found.append((*current, digest.hexdigest()))
                    current, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(found)
        if current:
            yield rows([(*current, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "ends_sha256"])

    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block").select("node.a", "node.b", "ids")
    return sorted_blocks.mapInArrow(run, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256"
    )


def merge_beginnings(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one row per node.

    ``members`` may list the ids of all conversations, those without turns included.

    - ``conv_id``, ``depth``: the smallest member and the number of turns; they identify the node
    - ``parent_conv_id``: the parent's smallest member, NULL for the root
    - ``n_convs``, ``n_children``: members and children
    - ``n_leaves``: nodes without children in the subtree, its top included
    - ``saved_tokens``: repeated characters that the subtree saves: for each node, the length
      of its last text times the members beyond the first
    - ``ends_sha256``: digest of the ids of the conversations that end here
    """
    members = (conversations if members is None else members).filter("conv_id is not null").select("conv_id").distinct()
    paths = save(_paths(number_turns(conversations), members), "trie-paths")
    steps = paths.select("conv_id", F.inline("path"))
    shared = save(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("chars").alias("chars"), F.max("parent").alias("parent"),
    ), "trie-nodes")
    children = shared.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = shared.join(children, "node", "left").fillna(0, ["n_children"])
    figures = nodes.select(
        "node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    names = paths.select("conv_id", "band", F.col("path.node").alias("names"))
    totals = _subtree_totals(figures, names, deepest)
    ends = paths.filter("ends").select("conv_id", F.element_at("path", -1)["node"].alias("node"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(totals, "node").join(_ends_digests(ends), "node", "left").join(parents, "parent", "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
