"""Operators over article records and the stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.config import DEFAULT_SPIDER
from presswork.functions.dates import publication_day
from presswork.functions.text import any_field_missing, missing_fields
from presswork.schemas import ARTICLE_FIELDS


def filter_category(articles: DataFrame, category: str) -> DataFrame:
    """Exact, case-sensitive category match; a null category never matches."""
    return articles.where(F.col("category") == F.lit(category))


def tag_source(articles: DataFrame, spider: str = DEFAULT_SPIDER) -> DataFrame:
    """Add the producer's name as ``spider``."""
    return articles.withColumn("spider", F.lit(spider))


def validate_articles(articles: DataFrame) -> DataFrame:
    """Add ``valid`` and ``missing``: the names of null, '' or [] fields, in record order."""
    return articles.withColumn("missing", missing_fields()).withColumn("valid", F.size("missing") == 0)


def split_valid(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejects keep their ``missing`` reasons."""
    checked = validate_articles(articles)
    return checked.where("valid").drop("valid", "missing"), checked.where(~F.col("valid")).drop("valid")


def rejected_article_counts(articles: DataFrame) -> DataFrame:
    """Rows missing each field, and rows missing any, in one pass."""
    aggs = [F.count(F.when(F.array_contains(missing_fields(), f), 1)).alias(f) for f in ARTICLE_FIELDS]
    aggs.append(F.count(F.when(any_field_missing(), 1)).alias("any"))
    wide = articles.agg(*aggs)
    names = ARTICLE_FIELDS + ["any"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("n_missing")) for n in names])
    )
    return wide.select(stacked.alias("r")).select("r.field", "r.n_missing")


def category_article_counts(articles: DataFrame) -> DataFrame:
    """Rows and distinct links per category, compared byte for byte."""
    per_link = articles.groupBy("category", "link").agg(F.count(F.lit(1)).alias("n"))
    return per_link.groupBy("category").agg(
        F.sum("n").alias("n_rows"), F.count("link").alias("n_links")
    )


def articles_per_publication_day(articles: DataFrame) -> DataFrame:
    """Rows and distinct links per day read from the textual date (null day kept)."""
    dated = articles.select(publication_day(F.col("date")).alias("day"), "link")
    per_link = dated.groupBy("day", "link").agg(F.count(F.lit(1)).alias("n"))
    return per_link.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count("link").alias("n_links"))


def dedupe_store_by_link(store: DataFrame) -> DataFrame:
    """Latest stored version (greatest ``_id``) of every link, with its copy count.

    Ids begin with the insert time, so the greatest is the latest. One hash
    aggregation with partial aggregation: a link stored many times costs one
    row per input partition before the shuffle.
    """
    cols = ["_id"] + ARTICLE_FIELDS
    return (
        store.groupBy("link")
        .agg(F.max(F.struct(*cols)).alias("r"), F.count(F.lit(1)).alias("n_copies"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols], "n_copies")
    )
