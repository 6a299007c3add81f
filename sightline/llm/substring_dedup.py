"""Remove every byte inside a 400-byte string that occurs more than once in the corpus.

Prefix doubling ranks all positions by growing prefixes and drops those that are
unique.  Here a rank is a hash of the prefix, so equal strings have equal ranks
without a lookup, and Spark groups positions by rank at three lengths:

1. 100 bytes, at sampled positions.  Of the 100-byte strings in each 400-byte
   window one is chosen by its content alone, so equal windows choose equal
   strings.  Runs of windows with the same choice form a block.  A block whose
   chosen string is unique holds no repeated window and is dropped.
2. A whole block with its last window (400 bytes or more).  Blocks of equal
   content repeat in full, and one of them stands for all from here on.
3. The same for parts of twelve windows of the remaining blocks: first the string
   that the windows of a part have in common, then the part with its last window.
4. Exactly 400 bytes, at every position of the remaining parts.

So copies of whole documents end at step 2 and only the edges of repeated passages
are ranked byte by byte.  Strings are equal where two independent 64-bit hashes are.

Matches never cross documents.  NULL and empty texts, and texts below 400 bytes,
lose nothing.  Repeated rows count as further occurrences of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, row_key, save, saved_for_a_while, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

LENGTH, SAMPLE, PART = 400, 100, 12
SLICE_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RollingHash:
    """Hashes of any substrings of one byte array, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        n, mask = len(data), (1 << 64) - 1
        values = np.random.default_rng(base).integers(0, mask, 256, dtype=np.uint64)
        self.inverse = self._powers(pow(base, -1, 1 << 64), n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * self._powers(base, n), out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, np.uint64)
        powers[:1] = 1
        return np.multiply.accumulate(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each i, the first place of the smallest of ``values[i : i + width]``."""
    n = len(values)
    marked = (values & ~np.uint64((1 << 31) - 1)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max)
    padded[:n] = marked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    smallest = np.minimum(ahead[: n - width + 1], behind[width - 1 : n])
    return (smallest & np.uint64((1 << 31) - 1)).astype(np.int64)


def find_blocks(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Blocks of windows: text number, first and last window start, sampled place and rank, block rank."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    names = ("text", "low", "high", "at", "sample", "block")
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = RollingHash(data, BASES[0])
    starts = np.arange(len(data) - SAMPLE + 1)
    samples = hashes.of(starts, starts + SAMPLE)
    chosen = _first_smallest(samples, LENGTH - SAMPLE + 1)
    text_of = np.repeat(np.arange(len(texts)), sizes)[: len(chosen)]
    whole = np.flatnonzero(np.arange(len(chosen)) + LENGTH <= ends[text_of])
    if len(whole) == 0:
        return {name: np.zeros(0, np.int64) for name in names}
    new = np.ones(len(whole), bool)
    new[1:] = (chosen[whole][1:] != chosen[whole][:-1]) | (text_of[whole][1:] != text_of[whole][:-1])
    first = np.flatnonzero(new)
    low, high = whole[first], whole[np.append(first[1:], len(whole)) - 1]
    text = text_of[low]
    before = (ends - sizes)[text]
    block = RollingHash(data, BASES[1]).of(low, high + LENGTH)
    at = chosen[low]
    ranks = samples[at].view(np.int64), block.view(np.int64)
    return dict(zip(names, (text, low - before, high - before, at - before, *ranks)))


def _blocks(keyed: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = find_blocks([(t or "").encode() for t in batch.column("text").to_pylist()])
            keys = batch.column("key").take(pa.array(found.pop("text")))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, found.values())], ["key", *found])

    key = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(run, f"key {key}, low long, high long, at long, sample long, block long")


def cut_blocks(data: bytes, blocks: list[dict]) -> dict[str, np.ndarray]:
    """Parts of at most ``PART`` windows of each block, cut at places counted from its sampled string.

    ``sample`` ranks the string that all windows of an uncut part have in common, and
    ``ranks`` holds the rank of every window.
    """
    hashes, other = (RollingHash(np.frombuffer(data, np.uint8), base) for base in BASES)
    columns = {name: np.array([b[name] for b in blocks], np.int64) for name in ("low", "high", "at", "done")}
    nearest, farthest = ((columns["at"] - columns[c]) // PART for c in ("high", "low"))
    counts = farthest - nearest + 1
    at, done = np.repeat(columns["at"], counts), np.repeat(columns["done"], counts)
    part = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - nearest, counts)
    last, first = at - part * PART, at - part * PART - PART + 1
    low, high = np.maximum(first, np.repeat(columns["low"], counts)), np.minimum(last, np.repeat(columns["high"], counts))
    widths = high - low + 1
    windows = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths - low, widths)
    return {
        "low": low, "high": high, "done": done.astype(bool),
        "sample": hashes.of(last, first + LENGTH).view(np.int64),
        "block": other.of(low, high + LENGTH).view(np.int64),
        "ranks": (other.of(windows, windows + LENGTH).view(np.int64), widths),
    }


def _parts(blocks_of_texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = cut_blocks(text.encode(), batch.column("blocks")[i].as_py())
                ranks, widths = found.pop("ranks")
                keys = batch.column("key").take(pa.array(np.full(len(widths), i)))
                ends = pa.array(np.concatenate([[0], np.cumsum(widths)]).astype(np.int32))
                arrays = [keys, *map(pa.array, found.values()), pa.ListArray.from_arrays(ends, pa.array(ranks))]
                yield pa.RecordBatch.from_arrays(arrays, ["key", *found, "ranks"])

    key = blocks_of_texts.schema["key"].dataType.simpleString()
    schema = f"key {key}, low long, high long, done boolean, sample long, block long, ranks array<long>"
    return blocks_of_texts.mapInArrow(run, schema)


def _compare(blocks: DataFrame, extra: str) -> tuple[DataFrame, DataFrame]:
    """Blocks that repeat in full, and one of each content that may repeat in part.

    ``done`` marks blocks already known to repeat; they stay only to be compared with.
    """
    with saved_for_a_while(blocks, "blocks") as blocks:
        samples = blocks.groupBy("sample").agg(
            F.count("*").alias("n"), F.min("block").alias("least"), F.max("block").alias("most")
        )
        # Saved first, so that Spark can split the rows of a frequent sample in the join.
        repeated = save(
            samples.filter("n > 1").select("sample", (F.col("least") != F.col("most")).alias("mixed")), "samples"
        )
        shared = save(blocks.join(repeated, "sample"), "shared-blocks")
    mixed = shared.filter("mixed")
    contents = mixed.groupBy("sample", "block").agg(
        F.count("*").alias("n"), F.max("done").alias("done"), F.min(F.struct("key", "low", "high", extra)).alias("first")
    )
    copied = mixed.join(contents.filter("n > 1").select("sample", "block"), ["sample", "block"], "left_semi")
    whole = shared.filter("not mixed").unionByName(copied.select(*shared.columns))
    rest = contents.select("sample", "first.*", (F.col("done") | (F.col("n") > 1)).alias("done"))
    return whole.filter("not done").select("key", "low", "high"), rest


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Ranges of window starts (``key``, ``low``, ``high``) whose windows occur more than once."""
    keyed = docs.select(row_key("doc_id", "text").alias("key"), "text")
    blocks = _blocks(keyed).withColumn("done", F.lit(False))
    whole_blocks, rest = _compare(blocks, "at")
    wanted = rest.groupBy("key").agg(F.collect_list(F.struct("low", "high", "at", "done")).alias("blocks"))
    whole_parts, rest = _compare(_parts(keyed.join(wanted, "key")), "ranks")
    windows = rest.select("key", "low", "sample", "done", F.posexplode("ranks").alias("i", "rank"))
    positions = save(windows.withColumn("low", F.col("low") + F.col("i")).drop("i"), "positions")
    ranks = positions.groupBy("sample", "rank").agg(F.count("*").alias("n")).filter("n > 1")
    single = positions.filter("not done").join(ranks, ["sample", "rank"], "left_semi")
    return whole_blocks.unionByName(whole_parts).unionByName(single.select("key", "low", F.col("low").alias("high")))


def remove_repeated_substrings(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """What is left of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and end of each maximal run
    of removed bytes), ``kept_sha256``, the remaining ``text`` without characters of
    which only some bytes are left and, if asked, ``kept`` (all remaining bytes).
    """
    ranges = repeated_windows(docs).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text").join(ranges, "key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            out: dict[str, list] = {"n_bytes": [], "removed": [], "kept_sha256": [], "text": [], "kept": []}
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                data = (text or "").encode()
                removed: list[dict] = []
                for r in sorted(found or [], key=lambda r: r["low"]):
                    if removed and r["low"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], r["high"] + LENGTH)
                    else:
                        removed.append({"start": r["low"], "end": r["high"] + LENGTH})
                edges = [0, *[x for r in removed for x in (r["start"], r["end"])], len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                values = len(data), removed, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"), left
                for column, value in zip(out.values(), values):
                    column.append(value)
            if not with_bytes:
                del out["kept"]
            types = dict(n_bytes=pa.int64(), kept_sha256=pa.string(), text=pa.string(), kept=pa.binary())
            types["removed"] = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            arrays = [pa.array(values, types[name]) for name, values in out.items()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *out])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_bytes long, removed array<struct<start: long, `end`: long>>, kept_sha256 string, text string"
    return rows.select("doc_id", "text", "ranges").mapInArrow(run, schema + ", kept binary" * with_bytes)


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the rest with its digest."""
    left = remove_repeated_substrings(read_table(spark, data_dir, "documents"), with_bytes=False)
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    spans = F.size("removed").cast("long")
    return left.select("doc_id", "n_bytes", length.alias("n_removed"), spans.alias("n_spans"), "kept_sha256", "text")
