"""Line deduplication against a plain Python version of the same rule."""

from itertools import accumulate

from sightline.llm.line_dedup import cut_into_chunks, drop_repeated_lines, remove_repeated_chunks

SCHEMA = "doc_id long, text string, chunks string"
PASSAGE = "\n".join(f"shared line {i}" for i in range(30))


def documents():
    own = lambda d: "\n".join(f"line {i} of document {d}" for i in range(12))
    rows = [(d, f"{own(d)}\n{PASSAGE}\n{own(-d)}", "x") for d in range(1, 8)]
    rows += [(20, None, None), (21, "", "y"), (22, "\n\n\n", None), (23, PASSAGE, "z"), (23, PASSAGE, "z")]
    rows += [(24, "a\n" * 2000, None), (None, f"{PASSAGE}\nodd", None), (1, "same id, other text\nsecond line", None)]
    return rows


def expected(spark, rows):
    cut = cut_into_chunks(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"]).collect()
    cut.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    seen, texts, earlier = {}, {}, []
    for row in cut:
        if (row.doc_id, row.text) in texts:
            continue
        lines, gone = row.text.split("\n"), set()
        for no, chunk in enumerate(row.chunks):
            place = (row.doc_id, row.text, no)
            passage = sum(line.strip(" ") != "" for line in chunk) >= 2
            if passage and seen.setdefault("\n".join(chunk), place) != place:
                start = sum(map(len, row.chunks[:no]))
                gone.update(range(start, start + len(chunk)))
        for other in [*earlier, lines]:
            gone |= repeated_runs(lines, other)
        earlier.append(lines)
        texts[row.doc_id, row.text] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return texts


def repeated_runs(lines, other):
    """Numbers of the lines in runs of over 50 words that ``other`` has too, or ``lines`` itself further up."""
    total = [0, *accumulate(len(line.split()) for line in lines)]
    change, below = [0] * (len(lines) + 1), {}
    for i in reversed(range(len(lines))):
        common = {j: below.get(j + 1, 0) + 1 for j in range(i if other is lines else len(other)) if lines[i] == other[j]}
        for j, n in common.items() if lines[i].strip() else ():
            end = i + (min(n, i - j) if other is lines else n)
            if total[end] - total[i] > 50:
                while not lines[end - 1].strip():
                    end -= 1
                change[i] += 1
                change[end] -= 1
        below = common
    return {i for i, n in enumerate(accumulate(change)) if n > 0}


def test_matches_plain_python(spark):
    rows = documents()
    want = expected(spark, rows)
    got = remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == want.get((r.row.doc_id, r.row.text)), r.row.doc_id
    assert sum(r.n_removed for r in got) > 20


def test_short_passages_go_whatever_stands_around_them(spark):
    rows, passages = [], {}
    for n in range(1, 7):
        for nth in range(8):
            lines = [" ".join(f"w{n}-{nth}-{i}-{k}" for k in range(51 // n + 1)) for i in range(n)]
            passages[n, nth] = "\n".join(lines[:1] + [""] * (n > 2) + lines[1:])
            for copy in range(3):
                own = [f"before {n} {nth} {copy}", f"after {n} {nth} {copy}"]
                rows.append((len(rows), "\n".join([own[0], passages[n, nth], own[1]]), "\n".join(own)))
    few = " ".join(f"few{i}" for i in range(50))
    rows += [(1000 + i, f"{i}\n{few}\n{-i - 1}", None) for i in range(3)]
    for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect():
        first = r.row.doc_id % 3 == 0 or r.row.doc_id >= 1000
        assert r.text == (r.row.text if first else r.row.chunks), r.row.doc_id
        assert (r.n_removed > 0) != first


def test_chunks_hold_every_line_and_follow_content(spark):
    long = "\n".join(f"line {i}" for i in range(200))
    cut = cut_into_chunks(spark.createDataFrame([(1, long, ""), (2, f"new\n{long}", "")], SCHEMA), ["text"]).collect()
    for r in cut:
        assert "\n".join(line for chunk in r.chunks for line in chunk) == r.text
    a, b = ({tuple(c) for c in r.chunks} for r in cut)
    assert len(a & b) >= len(a) - 2


def test_stage_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(*r, 7) for r in documents()], SCHEMA + ", n_chars long")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert out.count() == docs.count()
    assert out.filter("n_chars != length(text)").count() == 0
    assert drop_repeated_lines(docs.limit(0)).count() == 0
