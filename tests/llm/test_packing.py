"""Packing against the tokenizer library and the rules of a packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sightline.llm.packing import default_vocabulary, load_encoder, pack_documents, pack_histogram, packed_sequences

TEXTS = [
    None, "", " ", "one", "it's  two\n\n\tlines ", "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n<|endoftext", "ünïcödé 中文 👩‍👩‍👧 x̀", "a" * 5000,
    "word " * 3000, "1234567890 " * 900, "\x00\x01 ctrl\r\n", "same", "same",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_vocabulary())


def test_ids_match_the_tokenizer_library(tokenizer, tiny):
    import pyarrow.parquet as pq

    encoder = load_encoder(default_vocabulary())
    documents = pq.read_table(os.path.join(tiny, "documents.parquet")).column("text").to_pylist()
    for text in [t for t in TEXTS + documents if t]:
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(spark, tokenizer):
    rows = [(i % 11 or None, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    pieces = pack_documents(docs, default_vocabulary())
    found = pieces.collect()
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, _ in rows]
    assert sum(p.length for p in found) == sum(map(len, want))
    wanted = defaultdict(int)
    for (doc_id, _, _), ids in zip(rows, want):
        for start in range(0, len(ids), 2048):
            wanted[doc_id, start, tuple(ids[start : start + 2048]), len(ids)] += 1
    places = defaultdict(list)
    for p in found:
        wanted[p.doc_id, p.start, tuple(p.ids), p.doc_tokens] -= 1
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        places[p.sequence_id].append((p.offset, p.length))
    assert not any(wanted.values())
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    whole = packed_sequences(pieces).collect()
    assert {r.sequence_id for r in whole} == set(places)
    assert sum(len(r.ids) for r in whole) == sum(map(len, want))
    assert pack_documents(docs.limit(0), default_vocabulary()).count() == 0


def test_histogram_packing_wastes_little():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.clip(rng.lognormal(6, 1, 50_000).astype(int), 1, 2048), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    patterns = pack_histogram(histogram)
    packed = defaultdict(int)
    for packs, pattern in patterns:
        assert sum(n * times for n, times in pattern) <= 2048
        for n, times in pattern:
            packed[n] += packs * times
    assert packed == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.99 * 2048 * sum(packs for packs, _ in patterns)
    assert len(patterns) < 6000
