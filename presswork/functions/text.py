"""Column functions for article text, URLs and record checks.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork.schemas import ARTICLE_FIELDS

# Characters that text cleaning turns into one space each: . , ! ? and newline.
CLEAN_PUNCTUATION = "[.,!?\n]"


def join_paragraphs(article: Column, sep: str = "") -> Column:
    """Concatenate the non-null paragraphs in order; a null array gives ''.

    With the default empty separator one paragraph's last word runs into the
    next one's first, as the stored corpus was built.
    """
    return F.coalesce(F.array_join(article, sep), F.lit(""))


def lower_each(text: Column) -> Column:
    """Lower-case character by character: a capital sigma gives the same letter at the end of a word as elsewhere."""
    return F.lower(F.translate(text, "Σ", "σ"))


def normalize_text(text: Column) -> Column:
    """Lower-case, then replace each . , ! ? and newline with exactly one space."""
    return F.regexp_replace(lower_each(text), CLEAN_PUNCTUATION, " ")


def corpus_text(article: Column, sep: str = "") -> Column:
    """The cleaned document text of an article's paragraph array."""
    return normalize_text(join_paragraphs(article, sep))


def url_category(url: Column) -> Column:
    """Second-to-last '/'-separated segment of the whole URL, query included.

    'http://h/a/b/c.html' gives 'b', 'http://h' gives '' and 'x' gives null.
    """
    return F.try_element_at(F.split(url, "/"), F.lit(-2))


def url_host(url: Column) -> Column:
    """Lower-cased host: the text between '://' and the next '/', '?', '#' or ':'.

    Null when the URL has no '://' or holds a space.
    """
    host = F.regexp_extract(url, r"://([^/?#:]*)", 1)
    ok = url.contains("://") & ~url.contains(" ")
    return F.when(ok, F.lower(host))


def host_allowed(url: Column, domain: str) -> Column:
    """True when the URL's host is ``domain`` or one of its subdomains."""
    host = url_host(url)
    d = domain.lower()
    return F.coalesce((host != "") & ((host == d) | host.endswith("." + d)), F.lit(False))


def _is_missing_field(name: str) -> Column:
    c = F.col(name)
    if name == "article":
        return c.isNull() | (F.size(c) == 0)
    return c.isNull() | (c == "")


def missing_fields(fields: list[str] | None = None) -> Column:
    """Names of the missing record fields, in record order ([] when none is)."""
    names = fields or ARTICLE_FIELDS
    return F.filter(
        F.array(*[F.when(_is_missing_field(n), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )


def any_field_missing(fields: list[str] | None = None) -> Column:
    """True when any record field is null, '' or an empty array."""
    names = fields or ARTICLE_FIELDS
    out = F.lit(False)
    for n in names:
        out = out | _is_missing_field(n)
    return out
