"""Group documents whose sets of 5-word shingles overlap by three quarters or more.

1. One pass hashes each text's shingles and takes many universal hash minima.
   Texts with equal sets form one node, so exact copies cost nothing further.
2. Minima are banded: nodes that agree on all rows of a band share a bucket.
3. Each bucket links its nodes to the one that shares most buckets with others, as
   the text that all copies come from does.  Pairs pass a comparison of signatures
   and are then confirmed on their full shingle sets.
4. Connected components by alternating large-star and small-star steps.
5. In buckets that still hold several components, nodes of different components are
   compared if they share one of their rarest shingles.  Other pairs cannot reach the
   threshold, so the components are those of all links, though no group was ever
   expanded into all its pairs.

``BANDS`` bands of ``ROWS`` rows miss a pair at the threshold with a chance of
about one in ten million, and closer pairs far less often.

A text shorter than five words is one shingle; a NULL text or one without words
has none, is linked with nothing and is kept.  Repeated ids are told apart by
their texts.  Sets are named by 64-bit hashes: among n distinct sets, about
n**2 / 2**65 pairs share a name by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import read_table, row_key, save, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
ROWS, BANDS = 5, 60
SLICE_BYTES = 1 << 20
SET_SCHEMA = "signature binary, shingles array<long>"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and the end of each text."""
    import xxhash

    names: dict[bytes, int] = {}
    words: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = text.encode("utf-8").translate(LOWER).split() if text else []
        counts[i] = len(found)
        for word in found:
            value = names.get(word)
            if value is None:
                value = names[word] = xxhash.xxh3_64_intdigest(word)
            words.append(value)
    values = np.array(words, np.uint64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = counts[text_of]
    width = np.minimum(size, SHINGLE_WORDS)
    hashes = width.astype(np.uint64)
    for step in range(SHINGLE_WORDS):
        after = np.minimum(np.arange(len(values)) + step, max(len(values) - 1, 0))
        hashes = np.where(step < width, _mixed(hashes + values[after] * np.uint64(2 * step + 3)), hashes)
    whole = place + width <= size
    hashes, text_of = hashes[whole], text_of[whole]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    hashes, text_of = hashes[new], text_of[new]
    return hashes, np.searchsorted(text_of, np.arange(len(texts)), side="right")


def hash_minima(hashes: np.ndarray, starts: np.ndarray, n_functions: int) -> np.ndarray:
    """Minima of ``n_functions`` universal hash functions over each non-empty set."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, n_functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, n_functions, dtype=np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(starts), n_functions), np.uint32)
    for k in range(n_functions):
        minima[:, k] = np.minimum.reduceat(low * factors[k] + shifts[k], starts)
    return minima


def sketch_texts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Set size, set name, band hashes and one-byte signatures of each text."""
    hashes, ends = shingle_sets(texts)
    sizes = np.diff(ends, prepend=0)
    full = np.flatnonzero(sizes)
    starts = (ends - sizes)[full]
    nodes = np.zeros(len(texts), np.uint64)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    signatures = np.zeros((len(texts), ROWS * BANDS), np.uint8)
    if len(full):
        nodes[full] = _mixed(np.add.reduceat(_mixed(hashes), starts) + sizes[full].astype(np.uint64))
        minima = hash_minima(hashes, starts, ROWS * BANDS)
        signatures[full] = (minima * np.uint32(0x9E3779B1)) >> np.uint32(24)
        by_band = minima.reshape(len(full), BANDS, ROWS).astype(np.uint64)
        name = np.arange(BANDS, dtype=np.uint64)[None, :]
        for row in range(ROWS):
            name = _mixed(name * np.uint64(0x9E3779B97F4A7C15) + by_band[:, :, row])
        bands[full] = name
    return {"sizes": sizes, "nodes": nodes.view(np.int64), "bands": bands.view(np.int64), "signatures": signatures}


def _in_arrow(rows: DataFrame, schema: str, compute) -> DataFrame:
    """Replace the column ``text`` of ``rows`` by what ``compute`` makes of slices of texts."""
    kept = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = compute(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *found.values()], [*kept, *found])

    given = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(run, f"{given}, {schema}")


def _sketches(texts: list[str | None]) -> dict[str, pa.Array]:
    found = sketch_texts(texts)
    bands = pa.FixedSizeListArray.from_arrays(pa.array(found["bands"].ravel()), BANDS).cast(pa.list_(pa.int64()))
    return {"n_shingles": pa.array(found["sizes"].astype(np.int64)), "node": pa.array(found["nodes"]), "bands": bands}


def _full_sets(texts: list[str | None]) -> dict[str, pa.Array]:
    hashes, ends = shingle_sets(texts)
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    signatures = sketch_texts(texts)["signatures"]
    return {
        "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
        "shingles": pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))),
    }


def _signatures_agree(pairs: DataFrame) -> DataFrame:
    """Pairs whose signatures suggest a similarity six standard errors below the threshold or more."""
    least = THRESHOLD_PERCENT / 100 - 6 * (0.25 * 0.75 / (ROWS * BANDS)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, ROWS * BANDS)
                for c in ("signature_a", "signature_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return pairs.mapInArrow(run, "a long, b long")


def confirm_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets reach the threshold."""
    side = lambda c, value: sets.select(F.col("node").alias(c), F.col(value).alias(f"{value}_{c}"))
    signed = pairs.join(side("a", "signature"), "a").join(side("b", "signature"), "b")
    near = save(_signatures_agree(signed), "near-pairs")
    both = near.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return both.filter(100 * shared >= THRESHOLD_PERCENT * union).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Alternates large-star and small-star steps: each links nodes to the smallest
    neighbour known, so a chain of links shortens fast and no neighbour list is
    ever gathered.  Every round starts from files in the shared work folder.
    """
    edges = save(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = large.join(lowest, "a").select(F.explode(F.array("b", "a")).alias("a"), F.col("low").alias("b"))
        edges = save(pairs.filter("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _pairs_beyond_centers(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes of different components that could still be linked.

    Every node of a bucket that holds several components takes part.  All sets are put in
    one order, rare shingles first.  Two sets that reach the threshold share so much that
    the first shingle they share has enough others after it in both.  So nodes meet only
    on shingles with enough after them, and these are rare ones unless a text has little
    of its own: texts that share a template but are not linked do not meet on it.

    Components, not nodes, meet first, since within a component nothing is left to find.
    They meet by shingle and size class, as sets of very different sizes are never linked.
    """
    placed = members.join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    several = F.min("component") < F.max("component")
    mixed = placed.groupBy("bucket").agg(several.alias("several")).filter("several").select("bucket")
    apart = placed.join(mixed, "bucket").select("node", "component").distinct()
    size = F.size("shingles").alias("size")
    every = save(
        apart.join(sets, "node").select("node", "component", size, F.explode("shingles").alias("shingle")), "shingles-apart"
    )

    # Shingles of one component come first in the order: no pair meets on them.
    spread = every.groupBy("shingle").agg(F.count("*").alias("n"), several.alias("several")).filter("several")
    from_here = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
    # The smallest and the largest set that can be linked with this one if they first meet here.
    least = F.ceil(F.col("size") * THRESHOLD_PERCENT / 100)
    most = F.floor(F.col("from_here") * (100 + THRESHOLD_PERCENT) / THRESHOLD_PERCENT) - F.col("size")
    meeting_points = save(
        every.join(spread.select("shingle", "n"), "shingle").withColumn("from_here", from_here)
        .select("shingle", "node", "component", "size", least.alias("least"), most.alias("most")).filter("least <= most"),
        "meeting-points",
    )

    size_class = lambda n: F.floor(20 * F.log(n))
    smaller = meeting_points.filter("size <= most").withColumn("class", size_class("size"))
    classes = F.sequence(size_class("least"), size_class(F.least("size", "most")))
    larger = meeting_points.select("shingle", F.explode(classes).alias("class"), F.col("component").alias("other")).distinct()
    meeting = smaller.select("shingle", "class", "component").distinct().join(larger, ["shingle", "class"])
    x = meeting.filter("component != other").join(smaller, ["shingle", "class", "component"]).alias("x")
    y = meeting_points.withColumnRenamed("component", "other").alias("y")
    fits = F.expr("x.size between y.least and least(y.size, y.most) and y.size <= x.most")
    pairs = x.join(y, ["shingle", "other"]).filter(fits)
    a, b = F.col("x.node"), F.col("y.node")
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``key``, ``n_shingles``, ``component``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id of the row's group, ``kept`` marks the row
    that has it.  Rows without an id are kept only if no row of their group has one.
    """
    keyed = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    sketches = save(
        _in_arrow(keyed, "n_shingles long, node long, bands array<long>", _sketches), "sketches"
    )
    nodes = save(
        sketches.filter("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("bands").alias("bands")),
        "nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = save(banded.join(shared, "bucket"), "buckets")

    busy = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "key")
    texts = keyed.select("key", "text").join(busy, "key").select("node", "text")
    sets = save(
        _in_arrow(texts, SET_SCHEMA, _full_sets).dropDuplicates(["node"]), "shingles"
    )

    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    centers = members.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node")).getField("node").alias("a")
    )
    members = save(members.join(centers, "bucket").select("bucket", "a", "node"), "stars")
    stars = members.filter("node != a").select("a", F.col("node").alias("b")).distinct()
    links = save(confirm_links(stars, sets), "links")
    components = connected_components(links)
    rest = save(confirm_links(_pairs_beyond_centers(members, components, sets), sets), "links")
    if not rest.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(rest))

    grouped = sketches.join(components, "node", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    smallest = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = grouped.join(smallest, "component", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return named.select(
        "doc_id", "key", "n_shingles", "component", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest id.

    Where several rows have that id, one of them stays.  Rows without words all stay.
    """
    groups = save(group_near_duplicates(docs).select("key", "n_shingles", "component", "kept"), "groups")
    tied = save(
        groups.filter("kept and n_shingles > 0").groupBy("component")
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1"),
        "tied-rows",
    )
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    copies = groups.filter("not kept").select("key").distinct()
    if tied.isEmpty():
        return rows.join(copies, "key", "left_anti").select("row.*")
    others = groups.filter("kept").join(tied, "component").select("key").distinct()
    firsts = rows.join(tied.select(F.col("first").alias("key")), "key", "left_semi")
    # Equal keys mean equal ids and texts, so any of the rows can stand for all.
    one_each = firsts.groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(copies.unionByName(others), "key", "left_anti").select("row.*").unionByName(one_each.select("row.*"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
