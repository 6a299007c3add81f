"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized once and cut into pieces of at most one sequence.  The
pieces' length histogram, of at most one row per length, is then packed on the
driver: lengths are placed longest first, each into the shortest pack that still
has room, and packs of equal content are kept as one pattern with a count.  Every
piece finds its place in the patterns by its rank among the pieces of its length.
No documents, pieces or ranks pass through the driver.

A NULL or empty text holds the end token alone.  Repeated rows are packed once
each.  A special token of the vocabulary that is written out in a text is encoded as
that token, as ``tokenizers`` does.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import read_table, save, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(vocabulary: str):
    """A byte-level BPE encoder for a ``tokenizers`` JSON file, run by the faster ``tiktoken``.

    In such a file a token's number is also its merge rank, and bytes are written
    as printable characters: those that have one stand for themselves, the others
    follow from code point 256 on.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize_into_pieces(docs: DataFrame, vocabulary: str, with_ids: bool) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, with ids if asked.

    ``task`` and ``nth`` number the pieces of one length within each task.
    """
    columns = {
        "doc_id": docs.schema["doc_id"].dataType.simpleString(),
        **dict.fromkeys(("start", "length", "ids_crc32", "doc_tokens", "nth"), "long"),
    } | ({"ids": "array<int>"} if with_ids else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        seen: Counter[int] = Counter()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            rows: list[list] = [[] for _ in columns]
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), END_TOKEN], "<u4")
                for start in range(0, len(ids), SEQUENCE_TOKENS):
                    piece = ids[start : start + SEQUENCE_TOKENS]
                    n = len(piece)
                    for column, value in zip(rows, (doc_id, start, n, zlib.crc32(piece.tobytes()), len(ids), seen[n], piece)):
                        column.append(value)
                    seen[n] += 1
            arrays = [pa.array([x.as_py() for x in rows[0]], batch.schema.field("doc_id").type)]
            arrays += [pa.array(x, pa.int64()) for x in rows[1:6]]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(rows[2])]).astype(np.int32)
                flat = np.concatenate(rows[6] or [np.zeros(0, "<u4")]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(arrays, list(columns))

    pieces = docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in columns.items()))
    return pieces.withColumn("task", F.spark_partition_id())


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns of packs for a histogram of lengths: (number of packs, ((length, times), ...)).

    Lengths are placed longest first, each into the shortest pack with room; where
    none has room, new packs take as many of that length as fit.
    """
    fills: list[int] = []
    open_packs: dict[int, list[tuple[int, tuple]]] = {}

    def put(fill: int, packs: int, pattern: tuple) -> None:
        if fill not in open_packs:
            insort(fills, fill)
            open_packs[fill] = []
        open_packs[fill].append((packs, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and fills and fills[0] + length <= size:
            fill = fills[0]
            packs, pattern = open_packs[fill].pop()
            if not open_packs[fill]:
                del open_packs[fill], fills[0]
            times = min((size - fill) // length, max(1, left // packs))
            used = min(packs, left // times)
            left -= used * times
            put(fill + times * length, used, (*pattern, (length, times)))
            if packs > used:
                put(fill, packs - used, pattern)
        fit = size // length
        if left // fit:
            put(fit * length, left // fit, ((length, fit),))
        if left % fit:
            put(left % fit * length, 1, ((length, left % fit),))
    return [pack for fill in fills for pack in open_packs[fill]]


def _places(patterns: list[tuple[int, tuple]]) -> dict[str, np.ndarray]:
    """Runs of ranks of each length and where they go, in order of length and rank."""
    first_rank: Counter[int] = Counter()
    runs, sequence = [], 0
    for packs, pattern in patterns:
        offset = 0
        for length, times in pattern:
            runs.append((length, first_rank[length], times, sequence, offset))
            first_rank[length] += packs * times
            offset += length * times
        sequence += packs
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "times", "sequence", "offset"), table.T))


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents of ``docs`` (``doc_id``, ``text``) with ``sequence_id`` and ``offset``."""
    pieces = save(tokenize_into_pieces(docs, vocabulary, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.pieces for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    places = _places(pack_histogram(histogram))
    starts = list(zip(places["length"].tolist(), places["rank"].tolist()))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.array([bisect_right(starts, x) - 1 for x in zip(length.tolist(), rank.tolist())], np.int64)
            copy, nth = np.divmod(rank - places["rank"][run], places["times"][run])
            found = [places["sequence"][run] + copy, places["offset"][run] + nth * length]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *map(pa.array, found)], names)

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    names = [*kept, "sequence_id", "offset"]
    given = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, "rank").mapInArrow(place, f"{given}, sequence_id long, `offset` long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``ids`` and the ``pieces`` (document, start, length) in order."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id", "start", "length")))
    joined = pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
    part = lambda p: F.struct(*[p[c].alias(c) for c in ("doc_id", "start", "length")])
    return joined.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.transform("parts", part).alias("pieces"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def documents_in_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary(), with_ids=False)
