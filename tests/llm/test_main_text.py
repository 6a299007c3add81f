"""Main text of pages of several layouts, which are made up for the tests."""

import os
import re
import time
from html import unescape

import pytest
from sightline.llm.main_text import extract_main_text, main_text, page_texts, text_stretches

STORY = [
    "A short heading",
    "The first paragraph tells at some length what was seen near the creek on that evening, and by whom it was seen.",
    "Yes.",
    "The second one goes on with the tracks & the sounds that were heard after dark, until the rain set in and ended it.",
]
BODY = f"<h1>{STORY[0]}</h1><p>{STORY[1]}<p>{STORY[2]}</p><p>{STORY[3].replace('&', '&amp;')}</p>"
LINKS = "".join(f"<li><a href='/{i}'>Section number {i} of this site</a></li>" for i in range(12))
TALK = "<p>I saw the same thing once, and nobody believed me either, so thank you for writing all of this down for us.</p>"
LAYOUTS = {
    "marked article": f"<body><header><h2>The site</h2><p>{'Slogan of the site. ' * 9}</p></header><article>{BODY}</article><footer>{'Legal words. ' * 20}</footer>",
    "plain boxes": f"<div id=top><ul>{LINKS}</ul></div><div id=content>{BODY}</div><div class='comment-list'>{TALK}{TALK}</div><div><ul>{LINKS}</ul></div><div>Imprint</div>",
    "advert inside": f"<main><h1>{STORY[0]}</h1><p>{STORY[1]}</p><div class='ad-slot'>{'Buy this now! ' * 20}</div><p>{STORY[2]}</p><p>{STORY[3]}</p></main><aside>{TALK}</aside>",
    "comments in the article": f"<article class='post has-sidebar'>{BODY}<section id=comments><article>{TALK}</article></section></article>",
    "form and notice": f"<div role=alertdialog>{TALK}</div><form><p>{TALK}</p><input></form><div class=page>{BODY}</div><div style='display: none'>{TALK}</div>",
    "scripts and styles": f"<script>var a='</p><p>{'x' * 500}'</script><style>p{{}}</style><div>{BODY}</div><!-- <p>{'y' * 500}</p> --><noscript>{TALK}</noscript>",
    "table": f"<table><tr><td class=menu>{TALK}</td><td>{BODY}</td></tr></table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_is_kept(layout):
    assert main_text(f"<!DOCTYPE html><html><head><title>Title</title></head>{LAYOUTS[layout]}</html>") == "\n\n".join(STORY)


def test_white_space_and_references():
    assert main_text("<p> a&nbsp;\n b<br>c <b>d</b>e&#33; &lt;p&gt; 1 < 2 </p><p></p><p>&copy;</p>") == "a b c de! <p> 1 < 2\n\n©"
    assert [main_text(x) for x in (None, "", "<p> </p>", "just text", "<nav>only a menu</nav>")] == ["", "", "", "just text", ""]


def test_surge_and_dive():
    assert text_stretches([]) == []
    assert text_stretches([0, 5, 9, 400, 3, 0, 0, 7, 0, 0, 0, 30, 0]) == [(1, 8)]
    assert text_stretches([90, 0, 0, 0, 90, 0, 0, 0, 2]) == [(0, 1), (4, 5)]


@pytest.mark.parametrize("part", ["<a ", '<a "', "<div>", "<div class=ad>", "<li class=ad>x<i>", "<!--", "<script>", "&lt", "<", "<p>a", "<a href='"])
def test_time_grows_with_length(part):
    def seconds(n):
        start = time.process_time()
        main_text(part * n)
        return time.process_time() - start

    assert seconds(80_000) < 0.2 + 8 * min(seconds(20_000) for _ in range(2))


def test_every_page_of_a_table(spark, tiny):
    pages = spark.read.parquet(os.path.join(tiny, "pages.parquet")).select("page_id", "url", "html").collect()
    found = {row.page_id: row for row in page_texts(spark, tiny).collect()}
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page.html, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        text = "\n\n".join(filter(None, blocks))
        assert tuple(found[page.page_id]) == (page.page_id, page.url, text, len(text))


def test_odd_rows(spark):
    rows = [(None, None, None, "x"), (1, "u", "<p>a</p>", None), (1, "u", "<p>a</p>", None), (2, None, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert found == sorted([(None, None, ""), (1, "u", "a"), (1, "u", "a"), (2, None, "")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
