"""Token alignment against a plain merge of both token lists."""

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
from sightline.llm import token_alignment
from sightline.llm.packing import default_vocabulary
from sightline.llm.token_alignment import align_documents, aligned_documents, default_pieces, overlaps, shared_cuts

TEXTS = [
    None, "", " ", "one", "one two", "it's  two\n\n\tlines ", "<s> one </s><unk><|endoftext|>", "ünïcödé 中文 👩‍👩‍👧 x̀",
    "holds the piece mark ▁ itself", "<0x41>", "same text", "same text", "\x00\x01 ctrl\r\n", "👍" * 3000, "a" * 5000, " " * 700 + "x",
]


def tokens(text):
    """Ids and bytes of both tokenizers' tokens, read from their files by the libraries themselves."""
    import sentencepiece
    from tokenizers import Tokenizer

    if not hasattr(tokens, "both"):
        byte_level = Tokenizer.from_file(default_vocabulary())
        byte_level.encode_special_tokens = True
        tokens.both = byte_level, sentencepiece.SentencePieceProcessor(model_file=default_pieces())
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        tokens.bytes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        with open(default_vocabulary(), encoding="utf-8") as file:
            tokens.names = {i: name for name, i in json.load(file)["model"]["vocab"].items()}
    byte_level, pieces = tokens.both
    a = [(i, bytes(tokens.bytes[c] for c in tokens.names[i])) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
    name = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return a, [(i, name(i)) for i in pieces.encode(text)]


def merged(text):
    """Groups and links of one text."""
    a, b = tokens(text) if text else ([], [])
    joined = [b"".join(t for _, t in side) for side in (a, b)]
    if not text or joined != [f" {text}".encode()] * 2:
        return (0, 0), [], []
    groups, links, now, i, j = [], [], ([], []), 0, 0
    end_a, end_b = len(a[0][1]), len(b[0][1])
    now[0].append(a[0][0]), now[1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if end_a == end_b:
            groups.append(now)
            now = ([], [])
        if step_a:
            i += 1
        if step_b:
            j += 1
        if i == len(a):
            return (len(a), len(b)), groups, links
        if step_a:
            end_a += len(a[i][1])
            now[0].append(a[i][0])
        if step_b:
            end_b += len(b[j][1])
            now[1].append(b[j][0])


def expected(texts):
    found = [merged(t) for t in texts]
    counts = Counter(link for _, _, links in found for link in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for sizes, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        n_best = sum(counts[x] == best[x[0]] for x in links)
        yield *sizes, len(groups), len(links), n_best, sum(counts[x] for x in links), digest, written


def test_odd_texts_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 40)
    rows = [(i % 9 or None, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch string, pairs int").repartition(3)
    found = align_documents(docs, default_vocabulary(), default_pieces())
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")
    want = Counter((row[0], *e) for row, e in zip(rows, expected(TEXTS)))
    assert Counter(map(tuple, found.select(*columns).collect())) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, default_vocabulary(), default_pieces()).count() == 0


def test_every_document_of_a_table(spark, tiny):
    rows = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()
    want = {(row.doc_id, *e[:-1]) for row, e in zip(rows, expected([r.text for r in rows]))}
    assert set(map(tuple, aligned_documents(spark, tiny).collect())) == want


def test_cuts_and_overlaps_of_random_ends():
    chance = random.Random(5)
    for _ in range(400):
        size = chance.randint(1, 60)
        a, b = (sorted({*chance.sample(range(1, size + 1), chance.randint(0, size)), size}) for _ in "ab")
        assert [a[i] for i in shared_cuts(np.array(a), np.array(b))] == sorted({*a} & {*b})
        ranges_a, ranges_b = ([*zip([0, *x], x)] for x in (a, b))
        want = [(i, j) for i, (s, e) in enumerate(ranges_a) for j, (t, f) in enumerate(ranges_b) if s < f and t < e]
        assert list(zip(*map(np.ndarray.tolist, overlaps(np.array(a), np.array(b))))) == want
