"""Histories of records that are fetched again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.config import new_work_dir
from presswork.functions.dates import utc_day

CONTENT = ("title", "author", "date", "article")


def version_history(records: DataFrame) -> DataFrame:
    """The versions of each ``link`` with the time each was valid and its number of fetches.

    ``records`` has ``link``, ``fetched_at``, a unique ``page_id`` and the fields of
    CONTENT, and is written to the work folder once. Ordered by time and id, a
    record that differs from the one before it starts a version, numbered from 1.
    ``valid_to`` is null for the latest.

    Changes are found on digests, within each link's days first and then from day
    to day, so that a page fetched without end never fills a task. Texts are
    shuffled once, to join the versions that they start.
    """
    spark = records.sparkSession
    folder = new_work_dir(spark, "versions")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}), 256))
    records.select("link", "fetched_at", "page_id", *CONTENT, digest.alias("digest"), utc_day(F.col("fetched_at")).alias("day")).write.parquet(folder)
    stored = spark.read.parquet(folder)

    in_order = F.struct("fetched_at", "page_id")
    fetches = stored.select("link", "day", "digest", in_order.alias("at"))
    within = Window.partitionBy("link", "day").orderBy("at")
    changed = (F.col("digest") != F.lag("digest").over(within)).cast("int")
    # Null for a day's first record, which is compared with the day before.
    steps = fetches.withColumn("changed", changed)
    days = steps.groupBy("link", "day").agg(
        F.min_by("digest", "at").alias("first"), F.max_by("digest", "at").alias("last"), F.sum("changed").alias("changes")
    )
    by_day = Window.partitionBy("link").orderBy("day")
    opened = F.coalesce((F.col("first") != F.lag("last").over(by_day)).cast("int"), F.lit(1))
    earlier = F.sum(F.col("opened") + F.coalesce("changes", F.lit(0))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    # The version that a day's first record belongs to.
    days = days.withColumn("opened", opened).select("link", "day", (F.coalesce(earlier, F.lit(0)) + F.col("opened")).alias("version"))
    running = F.coalesce(F.sum("changed").over(within), F.lit(0))
    numbered = steps.withColumn("later", running).join(days, ["link", "day"]).withColumn("version", (F.col("version") + F.col("later")).cast("int"))
    versions = numbered.groupBy("link", "version").agg(F.min("at").alias("start"), F.count("*").alias("n_fetches"))
    following = versions.select("link", (F.col("version") - 1).alias("version"), F.col("start.fetched_at").alias("valid_to"))
    texts = stored.select(F.col("page_id").alias("first_page"), *CONTENT)
    return (
        versions.join(following, ["link", "version"], "left")
        .join(texts, F.col("start.page_id") == F.col("first_page"))
        .select("link", "version", F.col("start.fetched_at").alias("valid_from"), "valid_to", "n_fetches", *CONTENT)
    )
