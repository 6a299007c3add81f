"""Repetition measures against plain counting."""

import random
import re
from collections import Counter

import numpy as np
from sightline.llm.repetition import judge_repetition, keep_unrepetitive, longest_repeats


def longest_by_hand(words):
    found = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            found[i] = max(found[i], n)
    return found


def test_longest_repeats_match_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        texts = [[rng.randint(0, rng.choice([0, 1, 3, 8])) for _ in range(rng.randint(0, 25))] for _ in range(4)]
        text_of = np.repeat(np.arange(4), [len(t) for t in texts])
        got = longest_repeats(np.array(sum(texts, []), np.int64), text_of)
        assert got.tolist() == sum(map(longest_by_hand, texts), [])


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_and_verdicts(spark):
    rng = random.Random(2)
    clean = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"passage{i}" for i in range(70))
    texts = [None, "", " \n\t", "a b a b a b", "x\n\nx\nx\n", "ünï code   *|<>", clean, f"{clean} {passage} end {passage}", "z " * 50_000]
    texts += [" ".join(rng.choice("abcdef\n#") for _ in range(rng.randrange(300))) for _ in range(30)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "n_words int, text string, row string")
    got = {r.row.n_words: r for r in judge_repetition(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert got[6].kept
    assert not got[7].base_failed and not got[7].kept
    kept = keep_unrepetitive(docs)
    assert kept.columns == docs.columns and kept.filter("n_words = 6").count() == 1
    assert keep_unrepetitive(docs.limit(0)).count() == 0


def test_copied_passages_decide(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = {
        "copied once": f"{words('a', 60)} {words('copy', 30)} {words('b', 60)} {words('copy', 30)}",
        "short copy": f"{words('a', 120)} {words('copy', 12)} {words('b', 120)} {words('copy', 12)}",
        "refrain": " ".join(f"{words('copy', 9)} {words(f'verse{i}x', 30)}" for i in range(5)),
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r.row.name: (r.base_failed, r.kept) for r in judge_repetition(docs).collect()}
    assert got == {"copied once": (False, False), "short copy": (False, True), "refrain": (False, True)}
