"""Extraction from fetched pages: links, meta fields, paragraphs and records.

Each page's HTML is parsed once by the selector (``functions.html``); every
field below is read from that one struct. Filters that only need the URL or
status run before the parse, because Catalyst cannot push a filter on a UDF's
output below the UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.config import DEFAULT_BASE_URL
from presswork.functions.html import PARSED_PAGE_TYPE, page_selector
from presswork.functions.text import url_category
from presswork.operators.pages import is_success

# Names of the meta tags holding title, byline and date.
META_NAMES = ("hdl", "byl", "dat")


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return pages.where(is_success())


def parse_pages(
    pages: DataFrame,
    index_class: str = "articlesMonth",
    headline_id: str = "headlines",
    keep: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Add the parsed struct ``p`` to each page, parsing its HTML once."""
    selector = page_selector(index_class, headline_id, META_NAMES)
    return pages.select(*keep, selector(F.col("html")).alias("p"))


# Fields of the parsed struct that a link walk reads.
LINK_FIELDS = ("index_hrefs", "headline_hrefs")
ALL_FIELDS = tuple(PARSED_PAGE_TYPE.names)


def latest_parsed(pages: DataFrame, fields: tuple[str, ...] = ALL_FIELDS) -> DataFrame:
    """``(url, fetched_at, page_id, p)`` of each URL's latest successful fetch, ``p`` holding only ``fields``.

    Pages are parsed where they are read: only keys and the wanted fields are
    shuffled, never page bodies, and a URL fetched very often costs one row
    per input partition.
    """
    parsed = parse_pages(successful_fetches(pages), keep=("url", "fetched_at", "page_id"))
    wanted = F.struct(*[F.col(f"p.{f}").alias(f) for f in fields]).alias("p")
    return parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", wanted)).alias("k")).select("url", "k.*")


def _links(parsed: DataFrame, field: str, prefix: str | None) -> DataFrame:
    exploded = parsed.select("page_id", F.posexplode(F.col(f"p.{field}")).alias("pos", "href"))
    url = F.concat(F.lit(prefix), F.col("href")) if prefix is not None else F.col("href")
    return exploded.select("page_id", F.col("pos").cast("int").alias("pos"), url.alias("url"))


def index_links(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Month-listing links of year indexes, base URL prepended by concatenation."""
    return _links(parsed, "index_hrefs", base_url)


def headline_links(parsed: DataFrame) -> DataFrame:
    """Article links of month listings, used as written."""
    return _links(parsed, "headline_hrefs", None)


def meta_fields(parsed: DataFrame) -> DataFrame:
    """``(page_id, title, author, date)`` of parsed pages."""
    return parsed.select("page_id", "p.title", "p.author", "p.date")


def paragraph_texts(parsed: DataFrame) -> DataFrame:
    """``(page_id, paragraphs)`` of parsed pages."""
    return parsed.select("page_id", F.col("p.paragraphs").alias("paragraphs"))


def extract_articles(parsed: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One six-field record per page that has all three meta tags.

    ``link`` is the URL as fetched and ``category`` its second-to-last path
    segment. With ``strict=False`` pages lacking a tag are kept with nulls.
    ``keep`` names further columns of the pages.
    """
    records = parsed.select(
        "page_id",
        *keep,
        F.col("url").alias("link"),
        url_category(F.col("url")).alias("category"),
        "p.title",
        "p.author",
        "p.date",
        F.col("p.paragraphs").alias("article"),
    )
    if strict:
        records = records.where(
            F.col("title").isNotNull() & F.col("author").isNotNull() & F.col("date").isNotNull()
        )
    return records


def extraction_failures(parsed: DataFrame) -> DataFrame:
    """Pages whose title, byline or date tag is absent or empty, with which ones."""
    fields = list(zip(META_NAMES, ["title", "author", "date"]))

    def names(pred) -> F.Column:
        return F.filter(F.array(*[F.when(pred(F.col(f"p.{f}")), F.lit(n)) for n, f in fields]), lambda x: x.isNotNull())

    out = parsed.select(
        "page_id",
        "url",
        names(lambda c: c.isNull()).alias("missing"),
        names(lambda c: c == "").alias("empty"),
    )
    return out.where((F.size("missing") > 0) | (F.size("empty") > 0))
