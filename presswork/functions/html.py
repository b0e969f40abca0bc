"""The HTML selector: one parse per page gives every field extraction needs.

Spark's ``xpath`` needs well-formed XML, which fetched pages are not, so this
is the library's one Python helper. It is an Arrow UDF over the standard
library's ``html.parser`` that returns one struct per page:

* ``index_hrefs``    -- hrefs of ``div[class=C] > ul > li > a`` (each step a
  direct child, class compared exactly),
* ``headline_hrefs`` -- hrefs of ``ul[id=H] > li > a``,
* ``title``, ``author``, ``date`` -- ``content`` of the first ``<meta>`` named
  ``hdl``, ``byl`` and ``dat`` (null when absent or without content),
* ``paragraphs``     -- every non-empty text node whose parent is a ``<p>``.

Tree building follows the browser rules that matter here: void elements never
open, an opening ``<p>`` (or block element) closes an open ``<p>`` with its
inline children, a new ``<li>`` or ``<a>`` closes the open one, end tags
close up to their element, and script, style and comment content is ignored. Entities are
decoded in text and attribute values.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> first.
CLOSES_PARAGRAPH = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
        "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul"
    ).split()
)
# Elements that stop the search for an open <p> to close.
PARAGRAPH_SCOPE_BOUNDARIES = frozenset(
    "applet caption html table td th marquee object template button".split()
)
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])

# Pages whose parsed fields a worker holds at a time; Spark hands it thousands at once.
AT_ONCE = 100

# An attribute with a value inside a start tag, and a named entity inside such a value.
ATTRIBUTE = re.compile(r"""([^\s/>"'=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""")
NAMED_ENTITY = re.compile(r"&([A-Za-z][A-Za-z0-9]*)([;=]?)")

# Python workers receive this module's code by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_PAGE_TYPE = T.StructType(
    [
        T.StructField("index_hrefs", T.ArrayType(T.StringType())),
        T.StructField("headline_hrefs", T.ArrayType(T.StringType())),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("paragraphs", T.ArrayType(T.StringType())),
    ]
)


def decode_attribute(value: str) -> str:
    """Decode the entities of an attribute value.

    Unlike in text, a named entity without its semicolon stays as written when
    a letter, digit or ``=`` follows: ``?a=1&copy=2`` is a query string.
    """

    def keep_or_escape(entity: re.Match) -> str:
        name, end = entity.groups()
        known = end != "=" and name + end in html5
        return entity[0] if known else "&amp;" + entity[0][1:]

    return unescape(NAMED_ENTITY.sub(keep_or_escape, value))


class PageParser(HTMLParser):
    """Single-pass extraction of links, meta tags and paragraph text."""

    def __init__(self, index_class: str, headline_id: str, meta_names: tuple[str, str, str]):
        super().__init__(convert_charrefs=True)
        self.index_class = index_class
        self.headline_id = headline_id
        self.meta_names = meta_names
        self.stack: list[tuple[str, dict]] = []
        self.text: list[str] = []
        self.index_hrefs: list[str] = []
        self.headline_hrefs: list[str] = []
        self.meta: dict[str, str | None] = {}
        self.paragraphs: list[str] = []

    # -- text nodes -------------------------------------------------------
    def _flush(self) -> None:
        if self.text:
            node = "".join(self.text)
            self.text = []
            if node and self.stack and self.stack[-1][0] == "p":
                self.paragraphs.append(node)

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] in RAW_TEXT_ELEMENTS:
            return
        self.text.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    # -- elements ---------------------------------------------------------
    def _close_open_paragraph(self) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag == "p":
                del self.stack[i:]
                return
            if tag in PARAGRAPH_SCOPE_BOUNDARIES:
                return

    def _close_open_list_item(self) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag == "li":
                del self.stack[i:]
                return
            if tag in ("ul", "ol") or tag in PARAGRAPH_SCOPE_BOUNDARIES:
                return

    def _close_open_anchor(self) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag == "a":
                del self.stack[i:]
                return
            if tag in ("li", "ul", "ol", "p", "div") or tag in PARAGRAPH_SCOPE_BOUNDARIES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._flush()
        attributes: dict[str, str | None] = {}
        source = self.get_starttag_text() or ""
        if "&" in source:
            for name, value in ATTRIBUTE.findall(source):
                attributes.setdefault(name.lower(), decode_attribute(value.strip(value[0]) if value[0] in "\"'" else value))
        for name, value in attrs:
            attributes.setdefault(name, value)
        if tag in CLOSES_PARAGRAPH:
            self._close_open_paragraph()
        elif tag == "li":
            self._close_open_list_item()
        elif tag == "a":
            self._close_open_anchor()
        if tag == "a":
            self._match_link(attributes.get("href"))
        elif tag == "meta":
            name = attributes.get("name")
            if name in self.meta_names and name not in self.meta:
                self.meta[name] = attributes.get("content")
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, attributes))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def _match_link(self, href: str | None) -> None:
        if href is None or len(self.stack) < 2 or self.stack[-1][0] != "li":
            return
        parent_tag, parent_attrs = self.stack[-2]
        if parent_tag != "ul":
            return
        if parent_attrs.get("id") == self.headline_id:
            self.headline_hrefs.append(href)
        if len(self.stack) >= 3:
            tag, attributes = self.stack[-3]
            if tag == "div" and attributes.get("class") == self.index_class:
                self.index_hrefs.append(href)

    def result(self) -> dict:
        self._flush()
        hdl, byl, dat = self.meta_names
        return {
            "index_hrefs": self.index_hrefs,
            "headline_hrefs": self.headline_hrefs,
            "title": self.meta.get(hdl),
            "author": self.meta.get(byl),
            "date": self.meta.get(dat),
            "paragraphs": self.paragraphs,
        }


def parse_page(
    html: str,
    index_class: str = "articlesMonth",
    headline_id: str = "headlines",
    meta_names: tuple[str, str, str] = ("hdl", "byl", "dat"),
) -> dict | None:
    """Parse one page; ``None`` for a null page."""
    if html is None:
        return None
    parser = PageParser(index_class, headline_id, meta_names)
    parser.feed(html)
    parser.close()
    return parser.result()


def parse_batches(batches: Iterator[pa.Array], *names) -> Iterator[pa.Array]:
    """The parsed pages of Arrow batches, ``AT_ONCE`` at a time; ``names`` go to :func:`parse_page`."""
    page_type = to_arrow_type(PARSED_PAGE_TYPE)
    for html in batches:
        for start in range(0, len(html), AT_ONCE):
            yield pa.array([parse_page(doc.as_py(), *names) or {} for doc in html.slice(start, AT_ONCE)], page_type)


def page_selector(
    index_class: str = "articlesMonth",
    headline_id: str = "headlines",
    meta_names: tuple[str, str, str] = ("hdl", "byl", "dat"),
):
    """Return a ``Column -> Column`` that parses an HTML column into the page struct."""

    @F.arrow_udf(PARSED_PAGE_TYPE)
    def select_page(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_batches(batches, index_class, headline_id, meta_names)

    # Declared non-deterministic so that the optimizer never copies the call
    # into a pushed-down filter or a collapsed projection: each page is
    # parsed exactly once, however many fields the plan reads.
    parse_once = select_page.asNondeterministic()

    def apply(html_col: Column) -> Column:
        return parse_once(html_col)

    return apply
