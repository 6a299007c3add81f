"""Find credentials in text: keyword prefilter, anchored patterns, checksum validation.

An Aho-Corasick automaton finds all keywords of a text in one pass.  Each pattern
runs only where one of its keywords starts, so its cost follows the number of hits.
Long hexadecimal strings have no keyword and are found by a search for such runs.
Tokens that carry a checksum (a four-letter prefix such as ``ghp_``, 30 random
characters and their CRC-32 in six base-62 digits) count only if it is right.

Matches of one kind do not overlap, and a match that is too short still uses up its
characters.  Positions are code points of the whole text; ends are exclusive.  NULL
and empty texts have no matches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE_KINDS = ("assign", "access", "hex")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SLICE_BYTES = 4 << 20
SPANS = "array<struct<kind: string, start: long, `end`: long>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def checksum_digits(body: str) -> str:
    """The CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "checked": (CHECKED, lambda m: m[2] == checksum_digits(m[1])),
}


def keyword_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match in ``text``, in order of start and kind."""
    found = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    used = dict.fromkeys(RULES, 0)
    lowered = text.encode().lower().decode()  # of bytes, lower() changes A-Z alone
    for last, (kind, length) in automaton.iter(lowered):
        start = last - length + 1
        pattern, valid = RULES[kind]
        if start >= used[kind] and (match := pattern.match(text, start)):
            used[kind] = match.end()
            if valid(match):
                found.append((start, kind, match.end()))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "checked"))}
    return sorted(found, key=lambda x: (x[0], order[x[1]]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``text``) as the struct ``row``, with the ``spans`` of its secrets."""
    rows = docs.select(F.struct("*").alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_spans(text or "", automaton)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, SPANS_ARROW)], ["row", "spans"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, spans {SPANS}")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "row.doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
