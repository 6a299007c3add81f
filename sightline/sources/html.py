"""One lenient HTML pass per page, run in Arrow batches on the executors.

Spark has no forgiving HTML reader (its ``xpath`` rejects an unclosed ``<br>``),
so each page is read once with the standard library's ``html.parser`` inside
``mapInArrow`` and reduced to three small nested columns:

* ``links``:  every ``<a href>`` with its text, its href, the href resolved
  against the page URL, and the names of the configured selectors it lies in;
* ``firsts``: for each configured selector, the text of the first element
  matching it;
* ``fields``: for each ``<p>`` with a direct child ``span`` whose class is
  exactly the field class, the span's text (the label), the paragraph's own
  text nodes, and the text of its first direct child link.

Everything after that (filtering, positions, label and value cleanup,
pivoting) is done with column expressions.  Selectors are descendant chains of
``tag.class`` parts, e.g. ``"table.countytbl td.cs"``; class parts match whole
class tokens.

The tree is built leniently: void elements never open, an end tag closes the
nearest open element of its name (and anything left open inside it), an end
tag with nothing to close is ignored, and block starts close an open ``<p>`` the
way HTML does.  Neither reaches out of the table cell, caption or table it stands
in, and the end tag of a text style closes that style alone, so a stray or missing
tag does not detach what surrounds it.  Script and style text is raw text and never yields elements.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sightline.worker import ship_with_tasks, spread_for_python

ship_with_tasks(__name__)

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section "
    "summary table ul dd dt".split()
)
# Start tag -> open tags it closes first, and the tags that stop the search.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "a": ({"a"}, {"td", "th", "caption", "table"}),
}
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
CLOSING_STOPS = frozenset("td th caption table".split())
TEXT_STYLES = frozenset("b big code em font i nobr s small strike strong tt u".split())
P_SCOPE_STOP = frozenset("table td th button html".split())
ROWS_PER_OUTPUT_BATCH = 256


def parse_selector(css: str) -> list[tuple[str | None, frozenset[str]]]:
    """``"table.countytbl td.cs"`` -> [("table", {"countytbl"}), ("td", {"cs"})]."""
    parts = []
    for token in css.split():
        tag, *classes = token.split(".")
        parts.append((tag.lower() or None, frozenset(classes)))
    return parts


def _matches(node, part) -> bool:
    tag, classes = part
    return (tag is None or node.tag == tag) and classes <= node.classes


def _inside(ancestors: list, chain) -> bool:
    """True when the ancestor list (outermost first) contains the chain in order."""
    i = len(chain) - 1
    for node in reversed(ancestors):
        if i < 0:
            break
        if _matches(node, chain[i]):
            i -= 1
    return i < 0


class _Node:
    __slots__ = ("tag", "classes", "attrs", "on_close")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.on_close = []


class _Capture:
    """Collects all text while an element is open."""

    __slots__ = ("parts",)

    def __init__(self):
        self.parts = []

    def text(self):
        return "".join(self.parts)


class _Paragraph:
    __slots__ = ("node", "texts", "current", "label", "link_text", "is_field")

    def __init__(self, node):
        self.node = node
        self.texts = []
        self.current = None
        self.label = None
        self.link_text = None
        self.is_field = False


class PageReader(HTMLParser):
    def __init__(self, base_url, link_selectors, first_selectors, field_class):
        super().__init__(convert_charrefs=True)
        self.base = base_url or ""
        self.link_selectors = link_selectors
        self.first_selectors = first_selectors
        self.field_class = field_class
        self.stack: list[_Node] = []
        self.n_open: Counter[str] = Counter()  # by tag, so that no search runs for what is not open
        self.captures: list[_Capture] = []
        self.links = []
        self.firsts = {}
        self.fields = []
        self.paragraphs: list[_Paragraph] = []

    # -- tree maintenance ----------------------------------------------------
    def _close_to(self, index):
        while len(self.stack) > index:
            self._closed(self.stack.pop())

    def _closed(self, node):
        self.n_open[node.tag] -= 1
        for fn in node.on_close:
            fn()

    def _close_nearest(self, names, stops):
        if not any(self.n_open[name] for name in names):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in names:
                self._close_to(i)
                return
            if tag in stops:
                return

    def _flush_text_node(self):
        if self.paragraphs:
            para = self.paragraphs[-1]
            if para.current is not None:
                para.texts.append(para.current)
                para.current = None

    def handle_starttag(self, tag, attrs):
        self._flush_text_node()
        if tag in CLOSES_P:
            self._close_nearest({"p"}, P_SCOPE_STOP)
        if tag in IMPLIED_END:
            names, stops = IMPLIED_END[tag]
            self._close_nearest(names, stops)
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        parent = self.stack[-1] if self.stack else None
        para = self.paragraphs[-1] if self.paragraphs else None
        direct_child_of_para = para is not None and parent is para.node

        if tag == "a" and "href" in node.attrs:
            self._open_link(node)
        for name, chain in self.first_selectors.items():
            if name not in self.firsts and _matches(node, chain[-1]) and _inside(self.stack, chain[:-1]):
                self._capture_first(node, name)
        if direct_child_of_para:
            if tag == "span" and node.attrs.get("class") == self.field_class and para.label is None:
                para.is_field = True
                cap = self._capture(node)
                node.on_close.append(lambda p=para, c=cap: setattr(p, "label", c.text()))
            elif tag == "a" and para.link_text is None:
                cap = self._capture(node)
                para.link_text = ""
                node.on_close.append(lambda p=para, c=cap: setattr(p, "link_text", c.text()))
        if tag in VOID:
            for fn in node.on_close:
                fn()
            return
        self.stack.append(node)
        self.n_open[tag] += 1
        if tag == "p":
            p = _Paragraph(node)
            self.paragraphs.append(p)
            node.on_close.append(lambda p=p: self._close_paragraph(p))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1].tag == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if not self.n_open[tag]:
            return
        stops = frozenset({"table"} - {tag}) if tag in TABLE_TAGS else CLOSING_STOPS
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._flush_text_node()
                if tag in TEXT_STYLES:
                    self._closed(self.stack.pop(i))
                else:
                    self._close_to(i)
                return
            if self.stack[i].tag in stops:
                return

    def handle_data(self, data):
        for cap in self.captures:
            cap.parts.append(data)
        if self.paragraphs and self.stack and self.stack[-1] is self.paragraphs[-1].node:
            para = self.paragraphs[-1]
            para.current = data if para.current is None else para.current + data

    def handle_comment(self, data):
        self._flush_text_node()

    # -- collectors ----------------------------------------------------------
    def _capture(self, node):
        cap = _Capture()
        self.captures.append(cap)
        node.on_close.append(lambda c=cap: self.captures.remove(c))
        return cap

    def _capture_first(self, node, name):
        cap = self._capture(node)
        self.firsts[name] = None
        node.on_close.append(lambda c=cap, n=name: self.firsts.__setitem__(n, c.text()))

    def _open_link(self, node):
        href = node.attrs["href"]
        inside = [name for name, chain in self.link_selectors.items() if _inside(self.stack, chain)]
        try:
            target = urljoin(self.base, href.strip())
        except ValueError:
            target = None
        record = {"href": href, "target": target, "text": None, "selectors": inside}
        self.links.append(record)
        cap = self._capture(node)
        node.on_close.append(lambda r=record, c=cap: r.__setitem__("text", c.text()))

    def _close_paragraph(self, para):
        if para.current is not None:
            para.texts.append(para.current)
            para.current = None
        self.paragraphs.remove(para)
        if para.is_field:
            self.fields.append({"raw_label": para.label, "texts": para.texts, "link_text": para.link_text})

    def finish(self):
        self.close()
        self._flush_text_node()
        self._close_to(0)


LINK_TYPE = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("selectors", T.ArrayType(T.StringType())),
])
FIELD_TYPE = T.StructType([
    T.StructField("raw_label", T.StringType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("link_text", T.StringType()),
])


def read_page(html: str | None, url: str | None, link_selectors: dict, first_selectors: dict, field_class: str):
    """Parse one page; returns (links, firsts, fields) as plain Python values."""
    if html is None:
        return None, None, None
    reader = PageReader(url, link_selectors, first_selectors, field_class)
    reader.feed(html)
    reader.finish()
    ordered = [r for r in reader.links if r["text"] is not None]
    firsts = [(k, reader.firsts.get(k)) for k in first_selectors]
    return ordered, firsts, reader.fields


def parse_pages(
    pages: DataFrame,
    keep: list[str],
    link_selectors: dict[str, str] | None = None,
    first_selectors: dict[str, str] | None = None,
    field_class: str = "field",
    html_col: str = "html",
    url_col: str = "url",
) -> DataFrame:
    """Add ``links``, ``firsts`` (map name -> text) and ``fields`` to each page row.

    Only ``keep`` columns (the unique row id first) plus the html and url are shipped
    to Python; filter and project before calling so that the scan prunes the rest.
    """
    link_chains = {k: parse_selector(v) for k, v in (link_selectors or {}).items()}
    first_chains = {k: parse_selector(v) for k, v in (first_selectors or {}).items()}
    cols = list(dict.fromkeys(keep + [url_col, html_col]))
    src = spread_for_python(pages.select(*cols), keep[0])
    out_schema = T.StructType(
        [src.schema[c] for c in keep]
        + [
            T.StructField("links", T.ArrayType(LINK_TYPE)),
            T.StructField("firsts", T.MapType(T.StringType(), T.StringType())),
            T.StructField("fields", T.ArrayType(FIELD_TYPE)),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Emit bounded slices so one output batch never holds a whole input batch of pages.
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT_BATCH):
                batch = whole.slice(start, ROWS_PER_OUTPUT_BATCH)
                htmls = batch.column(html_col).to_pylist()
                urls = batch.column(url_col).to_pylist()
                links, firsts, fields = [], [], []
                for h, u in zip(htmls, urls):
                    lk, fs, fd = read_page(h, u, link_chains, first_chains, field_class)
                    links.append(lk)
                    firsts.append(fs)
                    fields.append(fd)
                arrays = [batch.column(c) for c in keep] + [
                    pa.array(links, type=arrow_schema.field("links").type),
                    pa.array(firsts, type=arrow_schema.field("firsts").type),
                    pa.array(fields, type=arrow_schema.field("fields").type),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)
