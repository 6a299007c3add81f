"""Quality rules on repetition, measured with a suffix array over each text's words.

A batch of texts is sorted as one suffix array: ranks of words are refined by
prefix doubling, and a suffix never reaches beyond its own text.  The longest
common prefixes of neighbours in that order give, for every word, the longest
repeated run of words that starts there; the union of those runs is the part of
the text that repeats.  Texts are judged whole, one task works on one slice of
rows, and nothing is shuffled.

A NULL or empty text has no words, all counts 0, and fails the length rule.
Repeated rows are judged alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sightline.llm.common import read_table, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
SLICE_BYTES = 4 << 20
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_copied_words", "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the quality rules.

    ``min_words``: shortest text kept.  ``max_repeat_percent``: most words, in
    percent, inside repeated 3-word windows.  ``span_words``: shortest repeated
    run that counts as a copied passage.  ``max_covered`` and ``max_longest``:
    largest share of the words that all such runs together, and the longest one
    alone, may cover.  A run counts wherever it stands, so a passage that is copied once
    covers twice its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    span_words: int = 10
    max_covered: float = 0.2
    max_longest: float = 0.1


def longest_repeats(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that occurs twice in its text.

    ``words`` holds word numbers of texts laid end to end, ``text_of`` the
    ascending number of the text of each word.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    end = np.searchsorted(text_of, text_of, side="right")
    order = np.argsort(text_of.astype(np.int64) * (int(words.max()) + 1) + words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank.copy()], 1
    while True:
        tied = np.zeros(n, bool)
        tied[:-1] |= ~new[1:]
        tied |= ~new
        places = np.flatnonzero(tied)
        if len(places) == 0:
            break
        at = order[places]
        follow = at + step
        inside = follow < end[at]
        second = np.where(inside, rank[np.minimum(follow, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[places] = at
        fresh = np.ones(len(at), bool)
        fresh[1:] = key[1:] != key[:-1]
        new[places] = fresh
        rank[at] = np.maximum.accumulate(np.where(fresh, places, 0))
        step *= 2
        levels.append(rank.copy())
    # Neighbours share 2**k words where their ranks of level k agree.
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) + (1 << k) <= end[a]
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        common += np.where(inside & (levels[k][i] == levels[k][j]), 1 << k, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(longest: np.ndarray, least: int) -> np.ndarray:
    """Mark the words inside any repeated run of at least ``least`` words."""
    n = len(longest)
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:n]) > 0


def _count_lines(text: bytes) -> int:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return repeated


def measure_texts(texts: list[str | None], rules: RepetitionRules) -> dict[str, np.ndarray]:
    """All measures of the rules for a list of texts."""
    n_texts = len(texts)
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    measures = {k: np.zeros(n_texts, np.int64) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines")}
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8")
        words = raw.split()
        ids.extend([numbers.setdefault(w, len(numbers)) for w in words])
        measures["n_words"][i] = len(words)
        spaces = sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
        measures["word_chars"][i] = len(text) - spaces
        measures["n_symbols"][i] = len(raw.translate(None, NOT_SYMBOLS))
        measures["n_dup_lines"][i] = _count_lines(raw)
    text_of = np.repeat(np.arange(n_texts), measures["n_words"])
    longest = longest_repeats(np.array(ids, np.int64), text_of)
    count = lambda marks: np.bincount(text_of[marks], minlength=n_texts).astype(np.int64)
    measures["n_repeat_words"] = count(covered_words(longest, 3))
    measures["n_copied_words"] = count(covered_words(longest, rules.span_words))
    measures["longest_repeat"] = np.zeros(n_texts, np.int64)
    np.maximum.at(measures["longest_repeat"], text_of, longest)
    return measures


def judge_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Add the measures and the verdict to every row of ``docs``.

    ``docs`` needs a string column ``text``.  The result has the given row as
    the struct ``row`` (so no column name can clash), the measures, ``base_failed``
    (too short, or too many words in repeated 3-word windows) and ``kept``.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = StructType([rows.schema["row"], *[StructField(name, LongType()) for name in MEASURES]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = measure_texts(batch.column("text").to_pylist(), rules)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(found[name]) for name in MEASURES]], ["row", *MEASURES]
            )

    measured = rows.mapInArrow(judge, schema)
    n, copied, longest = F.col("n_words"), F.col("n_copied_words"), F.col("longest_repeat")
    base = (n < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n)
    return measured.withColumn("base_failed", base).withColumn(
        "kept",
        ~F.col("base_failed")
        & (copied <= rules.max_covered * n)
        & ((longest < rules.span_words) | (longest <= rules.max_longest * n)),
    )


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    return judge_repetition(docs, rules).filter("kept").select("row.*")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs).select("row.doc_id", *[
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_copied_words", "longest_repeat",
    ])
