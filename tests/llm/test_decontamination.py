"""Benchmark matches against a plain search for every window."""

import hashlib
import random
import re

from sightline.llm.decontamination import drop_contaminated, find_benchmark_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def by_hand(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(item_id)
    return len(words), hit, found


def test_matches_plain_search(spark):
    rng = random.Random(5)
    text = lambda n, of: " ".join(rng.choice(["", "É", "A", "b-"]) + f"{rng.randrange(of)}" for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 25, 40]), 30)) for i in range(12)]
    items += [(12, "same same same same same same same same same same same"), (13, None), (14, " ,.; "), (15, "Été 7")]
    items += [(16, items[3][1]), (None, items[2][1]), (3, items[3][1])]
    docs = [(i, text(rng.randrange(120), 30), None) for i in range(30)]
    for i in range(30):
        item = rng.choice(items)[1] or ""
        cut = rng.randrange(12)
        docs.append((100 + i, f"{text(rng.randrange(20), 30)} {item.upper()[cut:]} {text(5, 30)}", "x"))
    docs += [(200, None, None), (201, "", "x"), (202, "same " * 3000, None), (203, "été 7", None), (203, "Été 7", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, words string")
    got = find_benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    clean = 0
    for r in got:
        n, hit, found = by_hand(r.row.text, items)
        words = {p.start + k for p in r.phrases for k in range(p.n_words)}
        assert (r.n_words, words, {p.item_id for p in r.phrases}) == (n, hit, found), r.row.doc_id
        assert found <= set(r.near_items)
        clean += not hit
    left = drop_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == frame.columns and left.count() == clean > 0


def test_words_out_of_order_match_by_proximity(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    swapped = "start alpha beta delta gamma epsilon zeta eta theta iota kappa end"
    docs = spark.createDataFrame([(1, swapped), (2, "alpha beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.row.doc_id: r for r in find_benchmark_passages(docs, items).collect()}
    assert (got[1].phrases, got[1].near_items) == ([], [7])
    assert (got[2].phrases, got[2].near_items) == ([], [])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.phrases) for r in find_benchmark_passages(docs, items).collect()] == [(2, [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
