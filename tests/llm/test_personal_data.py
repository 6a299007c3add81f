"""Personal data spans against plain searches, and the model on unseen numbers.  All data is made up."""

import random
import re
import time

from sightline.llm.personal_data import base_spans, find_personal_data, find_spans, practice_text, train_model


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_hand(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    ]
    spans = [(m.start(), i, k, m.end()) for i, (k, p, good) in enumerate(rules) for m in re.finditer(p, text) if good(m)]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_base_spans_match_plain_search():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", "255", "256", "4111111111111111", "4111 1111 1111 1111", "(", ")", "é", "٣", "x@y.z", "+1 (555) 010-9999", "10.0.0.1", "\n", "007"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        assert base_spans(text) == by_hand(text), text


def test_model_on_unseen_numbers():
    model, rng = train_model(), random.Random(77)
    right = wanted = found = 0
    for _ in range(1000):
        text, spans = practice_text(rng)
        got = model.label(text)
        right += len(set(got) & set(spans))
        wanted += len(spans)
        found += len(got)
    assert right > 0.95 * wanted and right > 0.95 * found, (right, wanted, found)
    assert find_spans("call (555) 010-9999 or +1 (555) 010-9999 by 2024-05-17, v1.2.3", model) == [
        (5, "likely_phone", 19), (23, "phone", 40),
    ]


def test_rows_and_long_texts(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "é me@example.org", None), (4, "1" * 100_000 + "z" * 100_000 + " 10.0.0.1", None), (5, "12 " * 20_000, ""),
            (6, "0" * 5000 + "1.2.3.4", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [("email", 2, 16)], 4: [("ip", 200_001, 200_009)], 5: [], 6: [("ip", 0, 5007)]}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_time_grows_with_the_number_of_matches():
    model = train_model()
    line = "2024-05-17 10:00:01 10.0.0.1 call 555 0100 ext 12, "

    def seconds(n):
        start = time.process_time()
        find_spans(line * n, model)
        return time.process_time() - start

    assert seconds(4000) < 0.2 + 7 * seconds(1000)
