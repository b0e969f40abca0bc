"""Fetch bookkeeping over the pages table: latest fetches and failures.

"Latest" means greatest ``fetched_at``, then greatest ``page_id``. Every
operator here is one hash aggregation by URL; partial aggregation runs before
the shuffle, so a URL fetched very often costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_success() -> Column:
    """A fetch succeeded when the status is 200 and the body is present."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Latest successful fetch of every URL that has one, with its fetch count."""
    latest = F.max(F.when(is_success(), F.struct("fetched_at", "page_id", "html")))
    return (
        pages.groupBy("url")
        .agg(latest.alias("k"), F.count(F.lit(1)).alias("n_fetches"))
        .where(F.col("k").isNotNull())
        .select(
            "url",
            F.col("k.page_id").alias("page_id"),
            F.col("k.fetched_at").alias("fetched_at"),
            F.col("k.html").alias("html"),
            "n_fetches",
        )
    )


def fetch_failures(pages: DataFrame) -> DataFrame:
    """URLs with failed fetches: how many, the latest status, and recovery.

    ``recovered`` is true when a successful fetch comes after the latest
    failed one.
    """
    key = F.struct("fetched_at", "page_id")
    failed = ~is_success()
    return (
        pages.groupBy("url")
        .agg(
            F.count(F.when(failed, 1)).alias("n_failed"),
            F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
            F.max(F.when(failed, key)).alias("last_failed"),
            F.max(F.when(~failed, key)).alias("last_success"),
        )
        .where(F.col("n_failed") > 0)
        .select(
            "url",
            "n_failed",
            F.col("last.http_status").alias("last_status"),
            F.coalesce(F.col("last_success") > F.col("last_failed"), F.lit(False)).alias("recovered"),
        )
    )
