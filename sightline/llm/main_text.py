"""Extract the main text of web pages by the distribution of text over lines.

1. Markup is stripped.  Each block element gives a line.  Elements that say what they are
   and are not the article (menus, adverts, forms, comments and the like, by element name,
   role, class or id) leave one empty line.
2. Lengths are summed over windows of ``WINDOW`` lines.  Text surges from the last empty line
   before a window of ``SURGE`` characters, or as many as the fullest one of the page has, and
   dives where a window holds none.  Lines that are mostly links count as empty, unless in an
   article.
3. What lies between surge and dive is kept, short lines included, except for stretches
   much shorter than the longest.  If the page marks its article, other lines do not count.

Character references are decoded, white space within a block becomes one space, and blocks
are joined by an empty line.  NULL and empty pages, and pages without text, give an empty
text.  Broken markup is read as browsers do: an unfinished tag or script runs to the end.
Repeated rows give repeated results, an empty table none.  Time grows with a page's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, text_slices
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

WINDOW, SURGE, LEAST_SHARE = 3, 80, 0.25
SLICE_BYTES = 4 << 20

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noembed|noframes|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
LABEL = re.compile(r"""\b(class|id|role|aria-hidden|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset(("br", "td", "th", "img"))
ARTICLE = frozenset(("article", "main"))
# Elements whose end tag may be left out; the next block ends them.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
ASIDE = frozenset("aside audio button canvas dialog footer form menu nav noscript object search select svg template video".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ASIDE_LABELS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
STATES = frozenset("has is no not with without".split())


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is no part of the article."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    for label, *values in LABEL.findall(attributes):
        label, value = label.lower(), "".join(values).lower()
        if label == "hidden" or (label == "aria-hidden" and value == "true"):
            return True
        if label == "style" and "display:none" in value.replace(" ", ""):
            return True
        if label == "role" and value in ASIDE_ROLES:
            return True
        if label in ("class", "id"):
            for word in value.split():
                parts = re.split("[-_]+", word)
                if parts[0] not in STATES and not ASIDE_LABELS.isdisjoint(parts):
                    return True
    return False


def _element_ends(tags: list[re.Match]) -> dict[int, int]:
    """For each start tag that has one, the number of its end tag."""
    ends, still_open = {}, defaultdict(list)
    for i, tag in enumerate(tags):
        if name := tag["name"]:
            if not tag["end"]:
                still_open[name.lower()].append(i)
            elif still_open[name.lower()]:
                ends[still_open[name.lower()].pop()] = i
    return ends


def read_lines(html: str) -> list[tuple[str, int, bool]]:
    """Text, counted length and whether it is in an article, for each block of a page."""
    tags = list(TAG.finditer(html))
    ends = _element_ends(tags)
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    at = link_start = linked = articles = i = 0
    in_link = False

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, len(text) if articles or 2 * linked < len(text) else 0, articles > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    while i < len(tags):
        tag = tags[i]
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name and not tag["end"] and _is_aside(name, tag["attributes"], articles > 0):
            end = ends.get(i)
            if end is None and name in OPEN_ENDED:
                end = next((k - 1 for k in range(i + 1, len(tags)) if (tags[k]["name"] or "").lower() in BLOCKS), len(tags) - 1)
                at = tags[end + 1].start() if end + 1 < len(tags) else len(html)
            elif end is not None:
                at = tags[end].end()
            if end is not None:
                end_line()
                lines.append(("", 0, articles > 0))
                i = end + 1
                continue
        if name in BLOCKS:
            end_line()
        elif name in SPACES:
            add(" ")
        elif name == "a":
            in_link = not tag["end"]
        if name in ARTICLE:
            articles = max(articles + (-1 if tag["end"] else 1), 0)
            lines += [("", 0, False)] * WINDOW
        i += 1
    add(html[at:])
    end_line()
    return lines


def text_stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Ranges of lines from each surge of text to the next dive, short ranges left out."""
    sums = [0, *accumulate(lengths)]
    windows = [sums[min(i + WINDOW, len(lengths))] - sums[i] for i in range(len(lengths))]
    surge = min(SURGE, max(windows, default=0))
    found, start, rise = [], None, 0
    for i, held in enumerate(windows):
        if start is None:
            if not lengths[i]:
                rise = i + 1
            elif held >= surge:
                start = rise
        elif not held:
            found.append((start, i))
            start, rise = None, i + 1
    if start is not None:
        found.append((start, len(lengths)))
    sizes = [sums[end] - sums[start] for start, end in found]
    return [stretch for stretch, size in zip(found, sizes) if size >= LEAST_SHARE * max(sizes)]


def main_text(html: str | None) -> str:
    lines = read_lines(html or "")
    if any(length and marked for _, length, marked in lines):
        lines = [line if line[2] else ("", 0, False) for line in lines]
    stretches = text_stretches([length for _, length, _ in lines])
    return "\n\n".join(text for start, end in stretches for text, _, _ in lines[start:end] if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", SLICE_BYTES):
            texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {page_id}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
