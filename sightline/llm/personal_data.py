"""Find personal data in text: patterns for clear cases, a trained segment model for the rest.

Patterns find email addresses, IP addresses, payment cards (by their check digit) and
international phone numbers.  Numbers written in other ways are left to a semi-Markov
conditional random field.  It splits each stretch of words with digits into segments
and labels them together: features describe a whole candidate segment (its layout of
digits and separators, its length, its check digit), and dynamic programming over
segments of at most ``MAX_ATOMS`` atoms picks the best boundaries and types.  Its spans
are added where no pattern matched, under kinds of their own.

The model is trained on the driver, in about a second, from ``practice_text``: invented
numbers in common layouts next to dates, prices, versions and order numbers.

Matches of one kind do not overlap, and one that fails its test is dropped with its
characters used up.  Positions are code points of the whole text; ends are exclusive.
NULL and empty texts have no matches.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, text_slices
from sightline.llm.secret_scan import SPANS, SPANS_ARROW, count_of, listed
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("likely_phone", "likely_card", "likely_ip")
MAX_ATOMS = 12
SLICE_BYTES = 4 << 20

# A run of digits is only tried from its start and never given back, which changes no
# match and keeps the search linear on long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)


def passes_check_digit(digits: str) -> bool:
    """The Luhn test."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and LOCAL_PART.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        used = match.end() if match else at + 1
        at = text.find("@", used)


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every pattern match, in order of start and kind."""
    found = [(start, "email", end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(digits := digits_of(m[0])) <= 19 and passes_check_digit(digits):
            found.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda x: (x[0], BASE_KINDS.index(x[1])))


def segment_features(segment: str) -> tuple[str, ...]:
    """What the model sees of a whole candidate segment."""
    digits = digits_of(segment)
    groups = re.findall(r"[0-9]+", segment)
    address = re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", segment) and all(int(g) <= 255 for g in groups)
    return (
        "layout " + re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)), segment),
        "separators " + "".join(sorted(set(re.sub(r"[0-9]", "", segment)))),
        f"digits {min(len(digits), 20)}",
        f"groups {min(len(groups), 6)}",
        f"address {bool(address)}",
        f"check digit {14 <= len(digits) <= 19 and passes_check_digit(digits)}",
    )


class SegmentModel:
    """A semi-Markov conditional random field over the atoms of a stretch of text."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self.known: dict[str, tuple[str, ...]] = {}

    def _edges(self, atoms: list[str]) -> list[tuple[int, int, str | None, tuple[str, ...]]]:
        """Possible segments (start, end, kind, features); single atoms may have no kind."""
        edges = []
        for end in range(1, len(atoms) + 1):
            edges.append((end - 1, end, None, ()))
            if not atoms[end - 1].isascii() or not atoms[end - 1].isdigit():
                continue
            for start in range(end - 1, max(-1, end - 1 - MAX_ATOMS), -1):
                if len(atoms[start]) > 1 and not atoms[start].isdigit() or atoms[start].isalpha():
                    break
                if atoms[start].isdigit() or atoms[start] in "(+":
                    features = segment_features("".join(atoms[start:end]))
                    edges += [(start, end, kind, features) for kind in ADDED_KINDS]
        return edges

    def _score(self, kind: str | None, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features) - 2.0 * (kind is not None)

    def label(self, text: str) -> list[tuple[int, str, int]]:
        """The best segmentation of ``text``: (start, kind, end) of its labelled segments."""
        atoms = ATOM.findall(text)
        best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-math.inf, None)] * len(atoms)
        for edge in self._edges(atoms):
            start, end, kind, features = edge
            score = best[start][0] + self._score(kind, features)
            if score > best[end][0]:
                best[end] = (score, edge)
        places = [0]
        for atom in atoms:
            places.append(places[-1] + len(atom))
        found, at = [], len(atoms)
        while at:
            start, end, kind, _ = best[at][1]
            if kind:
                found.append((places[start], kind, places[end]))
            at = start
        return found[::-1]

    def learn(self, text: str, spans: list[tuple[int, str, int]], rate: float) -> None:
        """One step up the gradient of the conditional log-likelihood of ``spans``."""
        atoms = ATOM.findall(text)
        edges = self._edges(atoms)
        scores = [self._score(kind, features) for _, _, kind, features in edges]
        ahead, behind = [0.0] + [-math.inf] * len(atoms), [-math.inf] * len(atoms) + [0.0]
        plus = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        for (start, end, _, _), score in zip(edges, scores):
            ahead[end] = plus(ahead[end], ahead[start] + score)
        for (start, end, _, _), score in sorted(zip(edges, scores), key=lambda x: -x[0][0]):
            behind[start] = plus(behind[start], behind[end] + score)
        places = [0]
        for atom in atoms:
            places.append(places[-1] + len(atom))
        truth = set(spans)
        for (start, end, kind, features), score in zip(edges, scores):
            if kind:
                likely = math.exp(ahead[start] + score + behind[end] - ahead[-1])
                step = rate * (((places[start], kind, places[end]) in truth) - likely)
                for feature in features:
                    self.weights[kind, feature] += step


def practice_text(rng: random.Random) -> tuple[str, list[tuple[int, str, int]]]:
    """An invented stretch of numbers and the spans in it that are personal data."""
    fill = lambda layout: re.sub("9", lambda _: str(rng.randrange(10)), layout)

    def card() -> str:
        digits = fill(rng.choice(["999999999999999", "99999999999999"]))
        digits += next(str(d) for d in range(10) if passes_check_digit(digits + str(d)))
        return re.sub(r"(.{4})(?=.)", r"\1" + rng.choice([".", "/", ""]), digits)

    makers = {
        "likely_phone": lambda: fill(rng.choice(["(999) 999-9999", "999-999-9999", "(099) 9999 9999", "999.999.9999", "099 999 9999", "(999)999-9999"])),
        "likely_card": card,
        "likely_ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        None: lambda: fill(rng.choice([
            "2099-09-19", "19.09.2099", "09/19/2099", "19:29", "9,999.99", "9.9.9", "9.9", "1999-2099", "9999999999", "9999999999999999",
            "99999", "9", "99", "999", "9999", "99-99", "9999 9999 9999 9999", "999999", "9.9.", "99%", "999 999", "x9", "999999999999", "(99)",
        ])),
    }
    text, spans = "", []
    for _ in range(rng.choice([1, 1, 2, 3])):
        kind = rng.choice([*makers, None, None])
        part = makers[kind]()
        if kind is None and 14 <= len(digits_of(part)) <= 19 and passes_check_digit(digits_of(part)):
            continue
        text += rng.choice([" ", ", ", "; "]) if text else ""
        if kind:
            spans.append((len(text), kind, len(text) + len(part)))
        text += part + rng.choice(["", "", ".", ","])
    return text, spans


def train_model(examples: int = 1200, seed: int = 1) -> SegmentModel:
    rng, model = random.Random(seed), SegmentModel()
    for i in range(examples):
        model.learn(*practice_text(rng), rate=0.5 / (1 + 3 * i / examples))
    return model


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with digits, each word one space after the last."""
    start = end = -1
    for m in re.finditer(r"[0-9]+", text):
        if m.start() < end:
            continue
        left = max(text.rfind(c, max(end, 0), m.start()) for c in " \t\n\r") + 1 or max(end, 0)
        right = re.compile(r"[^ \t\n\r]*").match(text, m.end()).end()
        if left == end + 1 and text[end] == " " and start >= 0:
            end = right
            continue
        if start >= 0:
            yield start, end
        start, end = left, right
    if start >= 0:
        yield start, end


def find_spans(text: str, model: SegmentModel) -> list[tuple[int, str, int]]:
    """All spans of ``text``: pattern matches, and the model's where none of those lies."""
    found = base_spans(text)
    taken = sorted((start, end) for start, _, end in found)
    added, at = [], 0
    for low, high in stretches(text):
        for start, kind, end in model.label(text[low:high]):
            while at < len(taken) and taken[at][1] <= low:
                at += 1
            nearby = takewhile(lambda span: span[0] < high, map(taken.__getitem__, range(at, len(taken))))
            if not any(a < low + end and low + start < b for a, b in nearby):
                added.append((low + start, kind, low + end))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *ADDED_KINDS))}
    return sorted(found + added, key=lambda x: (x[0], order[x[1]]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``text``) as the struct ``row``, with the ``spans`` of its personal data."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    weights = dict(train_model().weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentModel()
        model.weights = weights
        for batch in text_slices(batches, "text", SLICE_BYTES):
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_spans(text or "", model)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, SPANS_ARROW)], ["row", "spans"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, spans {SPANS}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "row.doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
