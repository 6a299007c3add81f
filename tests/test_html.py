"""The lenient HTML pass: links, first texts and field paragraphs.

Every page below is made up for these tests, some with deliberately broken markup.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.operators.fields import fields_to_record, labeled_fields
from sightline.sources.html import parse_pages, parse_selector, read_page

LINKS = {"cs": parse_selector("table.countytbl td.cs"), "caption": parse_selector("span.reportcaption"),
         "nav": parse_selector("nav ul li")}
FIRSTS = {"header": parse_selector("span.reportheader"), "class": parse_selector("span.reportclassification")}


def read(html, url="https://site.example/db/index.html"):
    return read_page(html, url, LINKS, FIRSTS, "field")


def test_links_inside_selectors_resolve_relative_targets():
    html = ('<table class="countytbl wide"><tr><td class="cs"><a href="a.asp?x=1">A</a>'
            '<td class="cs other"><a href="/b">B</a></table>'
            '<table class="other"><tr><td class="cs"><a href="c">C</a></td></tr></table>'
            '<span class="reportcaption"><a href="../r?id=1">R</a></span>')
    links, _, _ = read(html)
    got = [(l["text"], l["target"], l["selectors"]) for l in links]
    assert got == [
        ("A", "https://site.example/db/a.asp?x=1", ["cs"]),
        ("B", "https://site.example/b", ["cs"]),
        ("C", "https://site.example/db/c", []),
        ("R", "https://site.example/r?id=1", ["caption"]),
    ]


def test_script_text_and_unclosed_tags_do_not_hide_anchors():
    html = ('<html><head><script>var t = "</p><a href=x>no</a>";</script></head><body>'
            '<p><b>bold never closed<br><p>next<nav><ul><li><a href="n1">one<li><a href="n2">two</ul></nav>'
            '<!-- <a href="hidden">c</a> -->')
    links, _, _ = read(html)
    assert [(l["href"], l["text"], l["selectors"]) for l in links] == [("n1", "one", ["nav"]), ("n2", "two", ["nav"])]


def test_first_texts_and_entity_decoding():
    html = ('<span class="reportheader">Report # 12 &amp; more</span>'
            '<span class="reportheader">Report # 99</span><span class="x reportclassification">(Class B)</span>')
    _, firsts, _ = read(html)
    assert dict(firsts) == {"header": "Report # 12 & more", "class": "(Class B)"}


def test_field_paragraph_direct_text_and_link_fallback():
    html = (
        '<p><span class="field">OBSERVED:</span> Two prints.<br>Both fresh. <b>Note:</b> later\n</p>'
        '<p><span class="field">STATE:</span><a href="s">North</a></p>'
        '<p><span class="field">COUNTY:</span> <a href="c">Pine County</a> </p>'
        '<p><span class="field">NEAREST TOWN:</span> <a href="t"> Millbrook </a></p>'
        '<p><span class="field">DATE:</span></p>'
        '<p><span class="fields">NOT A FIELD:</span> x</p>'
    )
    _, _, fields = read(html)
    assert [(f["raw_label"], f["texts"], f["link_text"]) for f in fields] == [
        ("OBSERVED:", [" Two prints.", "Both fresh. ", " later\n"], None),
        ("STATE:", [], "North"),
        ("COUNTY:", [" ", " "], "Pine County"),
        ("NEAREST TOWN:", [" "], " Millbrook "),
        ("DATE:", [], None),
    ]


def test_field_values_labels_and_record(spark):
    html = (
        '<p><span class="field">OBSERVED:</span> Two prints.<br>Both fresh.</p>'
        '<p><span class="field">STATE:</span><a href="s">North</a></p>'
        '<p><span class="field">COUNTY:</span> <a href="c">Pine</a> </p>'
        '<p><span class="field">NEAREST TOWN:</span> <a href="t"> Millbrook </a></p>'
        '<p><span class="field">DATE:</span> 12</p><p><span class="field">UPDATE:</span> 13</p>'
        '<p><span class="field">DATE:</span>\t14 </p>'
    )
    pages = spark.createDataFrame([(1, "https://site.example/r", html)], "page_id long, url string, html string")
    parsed = parse_pages(pages, ["page_id"], first_selectors={"h": "span.reportheader"})
    rows = labeled_fields(parsed, ["page_id"]).orderBy("pos").collect()
    assert [(r.label, r.value) for r in rows] == [
        ("observed", "Two prints. Both fresh."), ("state", "North"), ("county", " "),
        ("nearest_town", " Millbrook "), ("date", "12"), ("update", "13"), ("date", "14"),
    ]
    rec = fields_to_record(parsed, "fields", {"date": "date", "state": "state", "year": "year"}, ["page_id"]).first()
    assert (rec.date, rec.state, rec.year) == ("12 14", "North", None)


def test_header_number_uses_the_first_marker_only(spark):
    from sightline.operators.fields import header_class, header_number

    df = spark.createDataFrame([("Report # 12 and Report # 13",), ("Report # x, Report # 14",), ("none",),
                                ("Report #15",), (None,)], "h string")
    got = [r.n for r in df.select(header_number(F.col("h")).alias("n")).collect()]
    assert got == [12, None, None, None, None]
    cls = spark.createDataFrame([("(Class B)",), ("x (a) (b) y",), ("()",), ("no parens",)], "c string")
    assert [r.k for r in cls.select(header_class(F.col("c")).alias("k")).collect()] == ["Class B", "a) (b", None, None]


def test_null_token_function_in_sql(spark):
    from sightline.functions.text import register_sql_functions

    register_sql_functions(spark)
    got = spark.sql("SELECT null_if_token('null') AS a, null_if_token('NULL') AS b, null_if_token(NULL) AS c").first()
    assert (got.a, got.b, got.c) == (None, "NULL", None)


def test_time_grows_with_open_elements():
    import time

    from sightline.sources.html import read_page

    def seconds(n):
        start = time.process_time()
        read_page("<div>" * n + "</b>" * n, "https://example.org/", {}, {}, "field")
        return time.process_time() - start

    assert seconds(16_000) < 0.2 + 8 * seconds(4000)
