"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so tokens correspond where their byte ranges overlap.

1. Each text is cut into groups at the offsets where tokens of both end.  A stretch of
   text is divided at a common end near its middle, found by bisecting the ends of either
   tokenizer in turn, and both halves are divided further.  What has no common end inside
   is a group.  All stretches of a batch are divided at the same time.
2. Every two tokens that overlap are a link.  Each batch of texts lists its different
   pairs of token ids once, with the number of texts that hold them.  Summing these lists
   gives each pair's count over the corpus, and the totals return to the batches along the
   same lists, so no pair is sent once per text.

Texts that are NULL or empty have no tokens, nor have those that a tokenizer changes (its
tokens do not join to the text).  Repeated rows count as further texts.  An empty table
gives no rows.  One text is always held whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, save, text_slices
from sightline.llm.packing import default_vocabulary, load_encoder
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

PIECES = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Vocabulary:
    """A tokenizer as a function from a text to ids, and the bytes of every id."""

    def __init__(self, encode, tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens])

    def exact(self, text: bytes, written: str) -> np.ndarray | None:
        """The ids of ``written``, or None if they do not join to ``text``."""
        ids = self.encode(written)
        joined = self.tokens.take(pa.array(ids))
        size = int(self.lengths[ids].sum())
        return ids if size == len(text) and (not size or joined.buffers()[2].to_pybytes()[:size] == text) else None


def byte_level(path: str) -> Vocabulary:
    """The byte-level vocabulary of a ``tokenizers`` file.  Special tokens in texts are plain text."""
    encoder = load_encoder(path)
    tokens = [b""] * encoder.n_vocab
    for token in encoder.token_byte_values():
        tokens[encoder.encode_single_token(token)] = token
    encode = lambda text: encoder.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)
    return Vocabulary(encode, tokens)


def sentence_pieces(path: str) -> Vocabulary:
    """The pieces of a ``sentencepiece`` model, which puts a space before every text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    name = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Vocabulary(lambda text: np.array(model.encode(text), np.int64), [name(i) for i in range(model.get_piece_size())])


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` also are in ``b``, as places in ``a``.  Both have the same last end."""
    found = []
    low, high = (np.array([x]) for x in (0, len(a) - 1))  # first and last token of each stretch; the last one's end is shared
    while len(low):
        found.append(high[low == high])
        low, high = low[low < high], high[low < high]
        middle = (low + high) // 2
        cut = _next_shared(a, b, middle)
        none = np.flatnonzero(cut == high)
        cut[none] = _last_shared(a, b, middle[none] - 1, low[none])
        whole = cut < low
        found.append(high[whole])
        low, cut, high = low[~whole], cut[~whole], high[~whole]
        # Halves stay in order of place, so that searches near each other follow each other.
        low, high = (np.stack(halves, axis=1).ravel() for halves in ((low, cut + 1), (cut, high)))
    return np.sort(np.concatenate(found))


def _next_shared(a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place from ``start`` on whose end both have."""
    at, searching = start.copy(), np.arange(len(start))
    while len(searching):
        end = a[at[searching]]
        other = b[np.searchsorted(b, end)]
        searching, other = searching[other != end], other[other != end]
        at[searching] = np.searchsorted(a, other)
    return at


def _last_shared(a: np.ndarray, b: np.ndarray, start: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The last place up to ``start`` whose end both have, or one before ``low``."""
    at, searching = start.copy(), np.flatnonzero(start >= low)
    while len(searching):
        end = a[at[searching]]
        place = np.searchsorted(b, end, side="right") - 1
        other = np.where(place >= 0, b[place], -1)
        searching, other = searching[other != end], other[other != end]
        at[searching] = np.searchsorted(a, other, side="right") - 1
        searching = searching[at[searching] >= low[searching]]
    return np.maximum(at, low - 1)


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b``, given by their ends, of all tokens that share a byte."""
    first = np.searchsorted(b, np.concatenate([[0], a[:-1]]), side="right")
    counts = np.searchsorted(b, a) - first + 1
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(a)), counts), np.repeat(first, counts) + nth


class Aligner:
    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = a, b
        sizes = len(a.lengths), len(b.lengths)
        written = [f"{i}{mark}" for size, marks in zip(sizes, (",|", ",;")) for mark in marks for i in range(size)]
        self.written = pa.array(written, pa.large_string())

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Counts and written groups of each text, and the pairs of ids that are linked."""
        ids: tuple[list, list] = ([], [])
        for text in texts:
            spaced = f" {text}".encode() if text else b""
            both = (self.a.exact(spaced, f" {text}"), self.b.exact(spaced, text)) if text else (None, None)
            for side, found in zip(ids, both):
                side.append(np.zeros(0, np.int64) if any(x is None for x in both) else found)
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in ids)
        ids_a, ids_b = (np.concatenate(side) for side in ids)
        empty = np.zeros(0, np.int64)
        if not len(ids_a):
            zeros = np.zeros(len(texts), np.int64)
            return dict(zip(COUNTS, (zeros,) * 4), groups=[b""] * len(texts), text=empty, pair=empty)
        a, b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        cuts_a = shared_cuts(a, b)
        cuts_b = np.searchsorted(b, a[cuts_a])
        text_of = np.repeat(np.arange(len(texts)), n_a)
        of_a, of_b = overlaps(a, b)
        return {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(text_of[cuts_a], minlength=len(texts)),
            "n_links": np.bincount(text_of[of_a], minlength=len(texts)),
            "groups": self._write(ids_a, ids_b, cuts_a, cuts_b, np.cumsum(n_a + n_b)),
            "text": text_of[of_a], "pair": ids_a[of_a] << 32 | ids_b[of_b],
        }

    def _write(self, ids_a, ids_b, cuts_a, cuts_b, text_ends) -> list[bytes]:
        """Groups as ``a1,a2|b1;a3|b2,b3``, for each text."""
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[cuts_a], last_b[cuts_b] = True, True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.concatenate([[0], cuts_b + 1])[group_a]] = ids_a + last_a * len(self.a.lengths)
        order[np.arange(len(ids_b)) + cuts_a[group_b] + 1] = 2 * len(self.a.lengths) + ids_b + last_b * len(self.b.lengths)
        words = self.written.take(pa.array(order))
        ends = np.frombuffer(words.buffers()[1], np.int64)[np.concatenate([[0], text_ends])]
        content = memoryview(words.buffers()[2])
        return [bytes(content[start : max(end - 1, start)]) for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def _aligned(docs: DataFrame, byte_vocabulary: str, piece_model: str, with_groups: bool) -> DataFrame:
    """Each text with its own figures; ``pairs`` and ``times`` say how often it has which pairs of its batch.

    The first row of a ``batch`` lists these pairs in ``listed``, with the number of texts in ``n_texts``.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, {' long, '.join(COUNTS)} long, groups_sha256 string, " + "groups string, " * with_groups
    schema += "pairs array<int>, times array<int>, batch long, listed array<long>, n_texts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(byte_vocabulary), sentence_pieces(piece_model))
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", BATCH_BYTES):
            n = batch.num_rows
            found = aligner.align(batch.column("text").to_pylist())
            listed, place = np.unique(found["pair"], return_inverse=True)
            held, times = np.unique(found["text"] * len(listed) + place, return_counts=True)
            text, pairs = np.divmod(held, max(len(listed), 1))
            ends = np.searchsorted(text, np.arange(n), side="right")
            once = [len(listed)] * n
            columns = {"doc_id": batch.column("doc_id")} | {c: pa.array(found[c]) for c in COUNTS}
            columns["groups_sha256"] = pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]])
            if with_groups:
                columns["groups"] = pa.array([g.decode() for g in found["groups"]])
            columns |= {
                "pairs": _lists(pairs.astype(np.int32), ends), "times": _lists(times.astype(np.int32), ends),
                "batch": pa.array([number] * n), "listed": _lists(listed, once),
                "n_texts": _lists(np.bincount(pairs, minlength=len(listed)).astype(np.int32), once),
            }
            number += 1
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str, with_groups: bool = True) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text of ``docs`` (``doc_id``, ``text``).

    - ``n_a``, ``n_b``: tokens by either tokenizer
    - ``n_groups``, ``n_links``: groups between shared ends, and pairs of overlapping tokens
    - ``groups``, if asked: the ids of each group, as ``a1,a2|b1;a3|b2,b3``; ``groups_sha256`` is its digest
    - ``n_best``: links to a counterpart that no other beats in the number of texts that have it
    - ``count_sum``: the number of texts that have the same pair of ids linked, summed over the links
    """
    aligned = save(_aligned(docs, byte_vocabulary, piece_model, with_groups), "aligned-texts")
    listed = aligned.filter(F.size("listed") > 0).select("batch", F.posexplode(F.arrays_zip("listed", "n_texts")).alias("nth", "pair"))
    listed = listed.select("batch", "nth", F.col("pair.listed").alias("pair"), "pair.n_texts")
    counts = save(listed.groupBy("pair").agg(F.sum("n_texts").alias("count")), "pair-counts")
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.join(rated, "pair").select(F.col("batch").alias("of_batch"), "nth", "count", "best")
    texts = aligned.drop("listed", "n_texts")
    kept = [c for c in texts.columns if c not in ("pairs", "times", "batch")]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("nth")
        pairs, times = (texts.column(c).combine_chunks().flatten().to_numpy() for c in ("pairs", "times"))
        ends = np.cumsum(texts.column("pairs").combine_chunks().value_lengths().to_numpy())
        result = texts.select(kept)
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            values = known.column(value).to_numpy().astype(np.int64)[pairs] * times
            sums = np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
            result = result.append_column(name, pa.array(np.diff(sums[np.concatenate([[0], ends])])))
        return result

    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept) + ", n_best long, count_sum long"
    return texts.groupBy("batch").cogroup(known.groupBy("of_batch")).applyInArrow(score, schema)


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary correspond in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = align_documents(docs, default_vocabulary(), default_pieces(), with_groups=False)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
