"""The HTML selector on small hand-written pages, in Python and through Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from presswork.functions.html import AT_ONCE, parse_batches, parse_page
from presswork.operators import extract

# Invented archive pages in the shapes the crawler meets.
YEAR_INDEX = """
<div class="articlesMonth"><ul>
  <li><a href="/2015/07.html">July</a></li>
  <li><a href="/2015/07.html">July again</a></li>
</ul></div>
<div class="articlesMonth wide"><ul><li><a href="/decoy.html">Other class</a></li></ul></div>
"""

LISTING = """
<ul id="headlines">
  <li><a href="http://www.news.example/2015/07/01/world/asia/a1.html">A1</a></li>
  <li><a href="http://www.news.example/2015/07/01/world/asia/a1.html">A1 again</a></li>
  <li><a href="http://www.news.example/2015/07/02/business/a2.html">A2</a></li>
  <li><a href="http://www.news.example/2015/07/03/arts/gone.html">Not stored</a></li>
  <li><a href="http://fakenews.example/x/a3.html">Other domain</a></li>
  <li><span><a href="http://www.news.example/x/nested.html">Not a direct child</a></span></li>
</ul>
<ul id="headlines-more"><li><a href="http://www.news.example/more.html">More</a></li></ul>
"""

ARTICLE = """<meta name="hdl" content="Ports &amp; Trade"><meta name="hdl" content="Second title">
<meta content="By A. WRITER" name="byl"><meta name="dat" content="July 1, 2015">
<p>Advertisement</p><script>var t="<p>no</p>";</script>
<p>Trade <a href="/x">talks</a> rose &amp; fell.</p><p></p><p><b>Bold<br><p>Tail</p>"""


def test_index_links_need_exact_class_and_direct_children():
    assert parse_page(YEAR_INDEX)["index_hrefs"] == ["/2015/07.html", "/2015/07.html"]


def test_headline_links_skip_nested_and_other_lists():
    hrefs = parse_page(LISTING)["headline_hrefs"]
    assert len(hrefs) == 5
    assert "http://www.news.example/x/nested.html" not in hrefs
    assert "http://www.news.example/more.html" not in hrefs


def test_meta_fields_take_first_tag_any_attribute_order():
    page = parse_page(ARTICLE)
    assert (page["title"], page["author"], page["date"]) == ("Ports & Trade", "By A. WRITER", "July 1, 2015")


def test_paragraph_text_nodes():
    assert parse_page(ARTICLE)["paragraphs"] == ["Advertisement", "Trade ", " rose & fell.", "Tail"]


def test_paragraph_rules_example():
    html = "<p>Trade <a>talks</a> rose &amp; fell.</p><p></p><p><b>Bold<br><p>Tail</p>"
    assert parse_page(html)["paragraphs"] == ["Trade ", " rose & fell.", "Tail"]


def test_comments_scripts_and_whitespace():
    html = "<p>a<!-- <p>hidden</p> -->b</p><style>p{}</style><p>\n</p><P>Up</P>"
    assert parse_page(html)["paragraphs"] == ["a", "b", "\n", "Up"]


def test_missing_and_empty_meta():
    page = parse_page('<meta name="hdl" content=""><meta name="byl"><p>x</p>')
    assert page["title"] == "" and page["author"] is None and page["date"] is None


def test_null_page():
    assert parse_page(None) is None


def test_selector_parses_each_page_once(spark):
    pages = spark.createDataFrame(
        [(1, "http://a/2015/index.html", YEAR_INDEX), (2, "http://a/l.html", LISTING), (3, "http://w/world/asia/a1.html", ARTICLE)],
        "page_id long, url string, html string",
    )
    parsed = extract.parse_pages(pages)
    records = extract.extract_articles(parsed)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    rows = records.collect()
    assert [(r.page_id, r.category, r.title) for r in rows] == [(3, "asia", "Ports & Trade")]
    links = extract.index_links(parsed, "http://archive.news.example").orderBy("page_id", "pos").collect()
    assert [r.url for r in links] == ["http://archive.news.example/2015/07.html"] * 2
    assert [r.pos for r in links] == [0, 1]
    lenient = extract.extract_articles(parsed, strict=False).where(F.col("page_id") == 1).collect()
    assert lenient[0].title is None


def test_unclosed_items_and_anchors():
    html = '<ul id="headlines"><li><a href="/1">one<li><a href="/2">two<a href="/3">three</ul>'
    assert parse_page(html)["headline_hrefs"] == ["/1", "/2", "/3"]


def test_entities_in_attributes_need_their_semicolon_before_letters_and_equals_signs():
    page = '<ul id="headlines"><li><a href="/x?a=1&section=asia&copy=2&amp;region=b&#38;c=3&lt">x</a></li></ul>'
    assert parse_page(page)["headline_hrefs"] == ["/x?a=1&section=asia&copy=2&region=b&c=3<"]


def test_parsed_pages_leave_a_worker_in_small_batches():
    pages = pa.array([ARTICLE, None] * AT_ONCE + [LISTING])
    parsed = list(parse_batches(iter([pages, pages[:0]])))
    assert [len(batch) for batch in parsed] == [AT_ONCE, AT_ONCE, 1]
    rows = [row for batch in parsed for row in batch.to_pylist()]
    assert rows[0] == parse_page(ARTICLE) and rows[-1] == parse_page(LISTING)
    assert set(rows[1].values()) == {None}
