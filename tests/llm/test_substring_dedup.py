"""Removal of repeated 400-byte strings against a plain search."""

import hashlib
import random
from collections import Counter

from sightline.llm.substring_dedup import remove_repeated_substrings


def by_hand(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        yield gone, bytes(b for b, g in zip(d, gone) if not g)


def test_matches_plain_search(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [text(n) for n in (380, 400, 401, 450, 700, 1500, 3000)]
    texts = [None, "", "short", "z" * 399, "z" * 400, "y" * 401, "x" * 2000, "ab" * 600, text(5000)]
    for _ in range(40):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(shared)
            if rng.random() < 0.5:  # an edit inside the shared part
                at = rng.randrange(len(part))
                part = part[:at] + "#" + part[at + 1 :]
            cut = rng.randrange(60)
            parts += [text(rng.randrange(300)), part[cut:] if rng.random() < 0.5 else part]
        texts.append("".join(parts))
    texts += [texts[12], texts[13]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(13, texts[13], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges int")
    got = sorted(remove_repeated_substrings(docs).collect(), key=lambda r: r.doc_id)
    want = list(by_hand([t for _, t, _ in sorted(rows)]))
    assert len(got) == len(rows)
    for r, (gone, left) in zip(got, want):
        removed = bytearray(len(gone))
        for span in r.removed:
            removed[span.start : span.end] = b"\1" * (span.end - span.start)
        assert (removed, bytes(r.kept)) == (gone, left), r.doc_id
        assert (r.kept_sha256, r.text) == (hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"))
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    assert remove_repeated_substrings(docs.limit(0)).count() == 0
