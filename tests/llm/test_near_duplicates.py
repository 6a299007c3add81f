"""Near-duplicate groups against a comparison of all pairs."""

import random

from sightline.llm import near_duplicates
from sightline.llm.near_duplicates import connected_components, group_near_duplicates, keep_one_of_each_group

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = [w.decode() for w in (text or "").translate(LOWER).encode().split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if union and 100 * len(sets[i] & sets[j]) >= 75 * union:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group, sets


def documents():
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 200]))]
        for copy in range(rng.choice([1, 4, 14])):
            words = list(words)  # each copy changes the one before it, so groups form chains
            for _ in range(rng.randrange(1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    rows += [(2001, None), (2002, ""), (2003, " \n"), (2004, "Two Words"), (2005, "two\twords"), (2006, "two words more")]
    rows += [(2007, "é É " * 30_000), (2008, "é É " * 30_000 + "x")]
    return rows


def test_matches_all_pairs(spark):
    rows = documents()
    group, sets = groups(rows)
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    got = {r.doc_id: r for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, _) in enumerate(rows):
        r = got[doc_id]
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), smallest[group[i]], doc_id == smallest[group[i]])


def test_texts_of_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(5)
    template = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(160):  # most are alike, but too much edited to be linked
        words = list(template)
        for place in rng.sample(range(150), rng.choice([1, 5, 6, 7, 8])):
            words[place] = f"new{rng.randrange(3)}"
        rows.append((doc_id, " ".join(words[:108] if doc_id % 2 else words)))
    compared = []
    confirm = near_duplicates.confirm_links
    monkeypatch.setattr(near_duplicates, "confirm_links", lambda p, sets: compared.append(p.count()) or confirm(p, sets))
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    group, _ = groups(rows)
    smallest = {g: min(i for i in range(len(rows)) if group[i] == g) for g in set(group)}
    assert {r.doc_id: r.component_id for r in got} == {i: smallest[group[i]] for i in range(len(rows))}
    assert len(smallest) > 80
    assert compared[-1] < 2 * len(rows), compared


def test_one_of_each_group_stays(spark):
    text = "one two three four five six"
    rows = [(3, text, 1), (3, text, 1), (None, text, 2), (4, text.upper(), 3), (4, "another text altogether", None), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    out = keep_one_of_each_group(docs)
    assert out.columns == docs.columns
    left = sorted(((r.doc_id or 0, r.text or "") for r in out.collect()))
    assert left == [(0, ""), (3, text), (4, "another text altogether")]
    other = text + " and" + text
    rows = [(1, other, 1), (1, other.upper(), 2), (1, other, 3), (2, other, 4), (None, text, 5), (None, text, 6), (5, "", 7), (5, "", 8)]
    out = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in out.collect()) == [(0, text), (1, other), (5, ""), (5, "")]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 103), 100)}
