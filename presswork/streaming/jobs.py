"""Structured Streaming jobs over the message log and the landing folder of pages.

Every job takes the source as parameters (``fmt`` = ``kafka`` with
``topic``/``servers``, or a file format with a ``location``), writes to a
durable sink below ``target`` with its checkpoint below the same folder, and
returns the sink's content read back once the available input is processed.
Restarting a job with the same ``target`` resumes from its checkpoint without
losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.config import DEFAULT_CATEGORY, DEFAULT_SPIDER, new_work_dir, table_path
from presswork.functions.dates import utc_day
from presswork.operators import clustering, features
from presswork.operators.extract import extract_articles, parse_pages
from presswork.operators.messages import (
    bad_message_reason,
    decode_messages,
    encode_messages,
    latest_update_per_link,
    quarantine_reason,
    usable_messages,
    value_digest,
    with_decoded,
)
from presswork.operators.pages import is_success
from presswork.plans.analysis import CLEAN_TEXT_SQL, TOKENS_SQL, bucket_sql, default_model_path, train_cluster_model_job
from presswork.plans.topic import DECODED_MESSAGES_SQL
from presswork.schemas import (
    ARTICLE_FIELDS,
    MESSAGE_LOG_SCHEMA,
    MESSAGE_VALUE_SCHEMA,
    STORED_ARTICLE_SCHEMA,
)
from presswork.sources import messages as msg_io
from presswork.sources import models
from presswork.sources.articles import write_snapshot
from presswork.sources.tables import (
    read_centers,
    read_file_stream,
    read_pages_stream,
    read_stop_words,
    read_store,
    stop_word_list,
)
from presswork.streaming.sinks import (
    BATCH_COL,
    await_stream,
    read_batch_log,
    start_file_sink,
    write_batch,
)


@dataclass
class LogSource:
    """Where the message log streams from."""

    fmt: str = "kafka"
    location: str | None = None
    topic: str | None = None
    servers: str | None = None
    starting_offsets: str = "latest"
    options: dict[str, str] = field(default_factory=dict)
    # How often to read: by default once, until the available input is processed.
    # With {"processingTime": "2 seconds"} a job keeps running until it is stopped.
    trigger: dict = field(default_factory=lambda: {"availableNow": True})

    def read(self, spark: SparkSession) -> DataFrame:
        return msg_io.read_message_stream(
            spark, self.fmt, self.location, self.topic, self.servers, self.starting_offsets, self.options
        )


def table_log_source(tables_dir: str) -> LogSource:
    """The message log table of a tables folder, streamed from its first row."""
    return LogSource(fmt="parquet", location=table_path(tables_dir, "news_topic"), starting_offsets="earliest")


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or new_work_dir(spark, name)


# -- append-only streams ---------------------------------------------------


def read_messages(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Land ``(msg_offset, msg_timestamp, msg_key, msg_value)`` of every message, exactly once."""
    target = _target(spark, target, "messages")
    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    out = stream.select("msg_offset", "msg_timestamp", "msg_key", "msg_value")
    await_stream(start_file_sink(out, f"{target}/data", f"{target}/checkpoint", trigger=log.trigger))
    schema = T.StructType([f for f in MESSAGE_LOG_SCHEMA.fields if f.name != "topic_partition"])
    return spark.read.schema(schema).parquet(f"{target}/data")


def archive_raw_messages(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Land every raw message, unchanged, in a table partitioned by UTC arrival day.

    Each micro-batch is range-partitioned by ``(day, msg_offset)`` before the
    sink: every writer task covers a contiguous run of days, so a batch
    writes about one file per day (plus one per task), and a day carrying
    most of the traffic is split by offset across several tasks instead of
    landing on one.
    """
    target = _target(spark, target, "raw-archive")
    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    out = stream.withColumn("day", utc_day(F.col("msg_timestamp"))).repartitionByRange("day", "msg_offset")
    await_stream(start_file_sink(out, f"{target}/data", f"{target}/checkpoint", trigger=log.trigger, partition_cols=("day",)))
    schema = T.StructType(MESSAGE_LOG_SCHEMA.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(f"{target}/data")


def stream_quarantine_messages(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Set unusable messages aside in their own table as they arrive, with the first reason that applies.

    Reasons, in order: ``null_value``, ``corrupt``, ``no_link`` (null or '').
    """
    target = _target(spark, target, "quarantine")
    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    bad = with_decoded(stream).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    out = bad.select("msg_offset", "reason", "msg_value")
    await_stream(start_file_sink(out, f"{target}/data", f"{target}/checkpoint", trigger=log.trigger))
    return spark.read.schema("msg_offset long, reason string, msg_value string").parquet(f"{target}/data")


def _decoded_usable(stream: DataFrame) -> DataFrame:
    return usable_messages(with_decoded(stream))


def score_topic_stream(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    target: str | None = None,
    source: LogSource | None = None,
) -> DataFrame:
    """Label each usable message's article with the saved cluster model.

    The model holds its own cleaning, stop list, hash width and IDF weights,
    so stream scoring equals batch scoring. With no ``model_path`` the
    session's default model is used, trained first if missing.
    """
    if model_path is None:
        model_path = default_model_path(spark, tables_dir)
        if not models.model_exists(spark, model_path):
            train_cluster_model_job(spark, tables_dir, model_path)
    model = models.load_model(model_path)
    target = _target(spark, target, "scored")
    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    docs = _decoded_usable(stream).select("msg_offset", "link", "article")
    scored = model.transform(docs).select("msg_offset", "link", F.col("prediction").cast("int").alias("prediction"))
    await_stream(start_file_sink(scored, f"{target}/data", f"{target}/checkpoint", trigger=log.trigger))
    return spark.read.schema("msg_offset long, link string, prediction int").parquet(f"{target}/data")


def center_labeller(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> Callable[[DataFrame], DataFrame]:
    """A function that turns an ``article`` column into the ``cluster_id`` of its nearest saved centre, and the distance.

    Feature weights (document frequencies) come from the stored category
    corpus, fitted once in batch; the saved centres travel with the scoring
    function, so it is a narrow map on tables and streams alike.
    """
    stop_words = stop_word_list(read_stop_words(spark, tables_dir))
    corpus_docs = read_store(spark, tables_dir, category).select("article")
    feature_model = features.fit_features(corpus_docs, stop_words)
    centers = clustering.collect_centers(read_centers(spark, tables_dir))

    def label(docs: DataFrame) -> DataFrame:
        kept = [c for c in docs.columns if c != "article"]
        featurized = feature_model.transform(docs).select(*kept, vector_to_array(F.col("features")).alias("features"))
        return clustering.assign_to_centers(featurized, centers).drop("features")

    return label


def _nearest_centers(spark: SparkSession, tables_dir: str, category: str, stream: DataFrame) -> DataFrame:
    """Usable messages of ``stream`` with the ``cluster_id`` of their nearest saved centre, and its distance."""
    docs = _decoded_usable(stream).select("msg_offset", "msg_timestamp", "link", "article")
    return center_labeller(spark, tables_dir, category)(docs)


def score_topic_stream_with_centers(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    target: str | None = None,
    source: LogSource | None = None,
) -> DataFrame:
    """Label each usable message with its nearest saved centre."""
    target = _target(spark, target, "scored-centers")
    log = source or table_log_source(tables_dir)
    scored = _nearest_centers(spark, tables_dir, category, log.read(spark)).drop("msg_timestamp")
    await_stream(start_file_sink(scored, f"{target}/data", f"{target}/checkpoint", trigger=log.trigger))
    return spark.read.schema("msg_offset long, link string, cluster_id int, distance double").parquet(f"{target}/data")


_TOPIC_COUNT_LOG = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n_messages", T.LongType()),
    ]
)


def stream_topic_counts(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    target: str | None = None,
    source: LogSource | None = None,
) -> DataFrame:
    """Running counts of usable messages per UTC day and nearest saved centre.

    A message counts on the day of its own timestamp, however late it
    arrives, so days never close: the state holds one count per day and
    centre. Updated counts go to a batch log, whose latest row per key holds.
    """
    target = _target(spark, target, "topic-counts")
    log = source or table_log_source(tables_dir)
    scored = _nearest_centers(spark, tables_dir, category, log.read(spark))
    counted = scored.groupBy(utc_day(F.col("msg_timestamp")).alias("day"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{target}/counts", batch_id))
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**log.trigger)
        .start()
    )
    await_stream(query)
    updates = read_batch_log(spark, f"{target}/counts", _TOPIC_COUNT_LOG)
    latest = updates.groupBy("day", "cluster_id").agg(F.max(F.struct(BATCH_COL, "n_messages")).alias("last"))
    return latest.select("day", "cluster_id", "last.n_messages")


def stream_pages_to_topic(
    spark: SparkSession,
    tables_dir: str,
    landing: str | None = None,
    fmt: str = "text",
    location: str | None = None,
    options: dict[str, str] | None = None,
    spider: str = DEFAULT_SPIDER,
    target: str | None = None,
) -> DataFrame:
    """Extract records from newly landed pages and publish each as one JSON message.

    ``landing`` is the folder (or one file) of fetched pages; it defaults to
    the pages table. No link walk and no de-duplication: every successful
    page with all three meta tags gives one message.
    """
    target = _target(spark, target, "pages-to-topic")
    location = location or f"{target}/topic"
    pages = read_pages_stream(spark, landing or table_path(tables_dir, "site_pages"))
    records = extract_articles(parse_pages(pages.where(is_success())))
    messages = encode_messages(records, spider, keep=("page_id",))
    query = msg_io.publish_stream(messages, fmt, location, f"{target}/checkpoint", options, id_col="page_id")
    await_stream(query)
    if fmt != "text":
        return spark.createDataFrame([], "page_id long, msg_key string, msg_value string")
    back = msg_io.read_published(spark, location, id_col="page_id")
    return back.select(F.col("page_id").cast("long").alias("page_id"), "msg_key", "msg_value")


def publish_articles_stream(
    spark: SparkSession,
    tables_dir: str,
    landing: str | None = None,
    fmt: str = "text",
    location: str | None = None,
    options: dict[str, str] | None = None,
    spider: str = DEFAULT_SPIDER,
    target: str | None = None,
) -> DataFrame:
    """Publish newly landed article records as keyless JSON messages, each exactly once.

    ``landing`` is a folder of stored-article files (default: the article
    table). Messages are read back with the ``_id`` of their row.
    """
    target = _target(spark, target, "publish-stream")
    location = location or f"{target}/topic"
    records = read_file_stream(
        spark, "parquet", landing or table_path(tables_dir, "article_store"), STORED_ARTICLE_SCHEMA
    )
    messages = encode_messages(records, spider, keep=("_id",))
    await_stream(msg_io.publish_stream(messages, fmt, location, f"{target}/checkpoint", options, id_col="_id"))
    if fmt != "text":
        return spark.createDataFrame([], "_id string, msg_key string, msg_value string")
    return msg_io.read_published(spark, location, id_col="_id")


# -- streams with memory across batches -------------------------------------

# Batch log of the first-offset state: per value digest, the smallest offset
# seen so far, as updated by each micro-batch.
_FIRST_LOG = T.StructType(
    [
        T.StructField("value_digest", T.BinaryType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
    ]
)
_LANDED = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_value", T.StringType()),
    ]
)
_QUARANTINED = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)


def _start_first_offsets(stream: DataFrame, log_path: str, checkpoint: str):
    """Keep the smallest offset of every distinct message value in Spark's state store.

    The state is keyed by the value's 32-byte digest and holds one offset, so
    it never stores message bodies. Each micro-batch costs lookups for its own
    keys only; partial aggregation collapses a much-redelivered value before
    the shuffle. The keys each micro-batch touched, with their current
    smallest offset, are appended to a batch log.
    """
    firsts = (
        stream.where(F.col("msg_value").isNotNull())
        .groupBy(value_digest(F.col("msg_value")).alias("value_digest"))
        .agg(F.min(F.struct("msg_offset", "topic_partition")).alias("first"))
        .select("value_digest", "first.*")
    )
    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, log_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_first_offsets(spark: SparkSession, log_path: str) -> DataFrame:
    """``(value_digest, msg_offset, topic_partition)``: the first position of each distinct value so far."""
    log = read_batch_log(spark, log_path, _FIRST_LOG)
    first = F.min(F.struct("msg_offset", "topic_partition")).alias("first")
    return log.groupBy("value_digest").agg(first).select("value_digest", "first.*")


def first_messages(spark: SparkSession, target: str) -> DataFrame:
    """Landed messages at the first position of their value; offsets repeat in every partition of a topic."""
    landed = spark.read.schema(_LANDED).parquet(f"{target}/landed")
    firsts = read_first_offsets(spark, f"{target}/first_offsets")
    same = [landed.msg_offset == firsts.msg_offset, landed.topic_partition.eqNullSafe(firsts.topic_partition)]
    return landed.join(firsts, same, "left_semi")


def stream_dedupe_messages(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Pass each distinct non-null message value once, at its smallest offset.

    Two checkpointed streams read the log: one lands raw messages exactly
    once (``landed``), one keeps the set of values already seen, with their
    first offsets, in Spark's state store (``first_offsets``). No time limit
    applies, so a redelivery arriving much later is still recognised. The
    passed messages are the first offsets joined with the landed messages,
    written as a new snapshot of ``passed``.
    """
    target = _target(spark, target, "dedupe")
    log = source or table_log_source(tables_dir)
    landing = start_file_sink(
        log.read(spark).select(*_LANDED.names),
        f"{target}/landed",
        f"{target}/checkpoints/landed",
    )
    firsts = _start_first_offsets(log.read(spark), f"{target}/first_offsets", f"{target}/checkpoints/first_offsets")
    await_stream(landing)
    await_stream(firsts)
    passed = first_messages(spark, target)
    version = write_snapshot(passed.select("msg_offset", "msg_timestamp", "msg_value"), f"{target}/passed")
    return spark.read.parquet(version)


def read_article_upserts(spark: SparkSession, target: str) -> DataFrame:
    """The article table kept by :func:`topic_to_store_ingest`, resolved by link from its logs.

    Each value counts at its first offset; per link the good value with the
    greatest such offset wins.
    """
    good = with_decoded(first_messages(spark, target)).where(bad_message_reason().isNull())
    return latest_update_per_link(good)


def topic_to_store_ingest(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Decode the log, quarantine bad messages and upsert valid articles by link.

    One stream lands every raw message, one writes bad ones (null, corrupt, or
    missing a field) with their reason to ``quarantine``, and one keeps each
    value's first offset in Spark's state store. A redelivered value keeps its
    first offset, so it never overrides a newer version. The resolved article
    table (latest good value per link) is written as a new snapshot of
    ``articles``; a failed run leaves the previous snapshot current.
    """
    target = _target(spark, target, "ingest")

    log = source or table_log_source(tables_dir)
    landing = start_file_sink(
        log.read(spark).select(*_LANDED.names), f"{target}/landed", f"{target}/checkpoints/landed"
    )
    bad = with_decoded(log.read(spark)).withColumn("reason", bad_message_reason()).where("reason is not null")
    setting_aside = start_file_sink(
        bad.select(*_QUARANTINED.names), f"{target}/quarantine", f"{target}/checkpoints/quarantine"
    )
    firsts = _start_first_offsets(log.read(spark), f"{target}/first_offsets", f"{target}/checkpoints/first_offsets")
    await_stream(landing)
    await_stream(setting_aside)
    await_stream(firsts)
    version = write_snapshot(read_article_upserts(spark, target), f"{target}/articles")
    return spark.read.parquet(version).select(*ARTICLE_FIELDS, "msg_offset")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Bad messages set aside by :func:`topic_to_store_ingest`, with their reasons."""
    return spark.read.schema(_QUARANTINED).parquet(f"{target}/quarantine")


_COUNT_LOG = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def stream_category_counts(
    spark: SparkSession, tables_dir: str, target: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Running counts of usable messages and distinct links per category.

    The state is Spark's own streaming aggregation by ``(category, link)``
    (checkpointed state store). Each micro-batch's updated counts go to a
    batch log; the current counts are the latest row per key, rolled up by
    category.
    """
    target = _target(spark, target, "category-counts")
    log_path = f"{target}/counts"
    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    counted = (
        _decoded_usable_any_link(stream)
        .where(F.col("category").isNotNull())
        .groupBy("category", "link")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, log_path, batch_id))
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_stream(query)
    return read_category_counts(spark, log_path)


def _decoded_usable_any_link(stream: DataFrame) -> DataFrame:
    decoded = with_decoded(stream)
    return decoded.where(F.col("msg_value").isNotNull() & ~F.col("corrupt"))


def read_category_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current counts per category from the batch log of the running counts."""
    log = read_batch_log(spark, log_path, _COUNT_LOG)
    latest = log.groupBy("category", "link").agg(F.max(F.struct(BATCH_COL, "n")).alias("last"))
    return latest.groupBy("category").agg(
        F.sum("last.n").cast("long").alias("n_messages"), F.count("link").alias("n_links")
    )


def stream_console_preview(
    spark: SparkSession,
    tables_dir: str,
    num_rows: int = 10,
    interval: str = "2 seconds",
    target: str | None = None,
    source: LogSource | None = None,
) -> DataFrame:
    """Print the first ``num_rows`` decoded messages (by offset) of each micro-batch.

    Micro-batches fire every ``interval``. The printed rows are also kept in
    a batch log, which is returned once the available input is processed.
    """
    target = _target(spark, target, "preview")
    log_path = f"{target}/shown"

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("msg_offset").limit(num_rows)
        first = decode_messages(first, keep=("msg_offset", "msg_timestamp")).orderBy("msg_offset").persist()
        try:
            first.show(num_rows, truncate=False)
            write_batch(first, log_path, batch_id)
        finally:
            first.unpersist()

    log = source or table_log_source(tables_dir)
    stream = log.read(spark)
    query = (
        stream.writeStream.foreachBatch(show)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(processingTime=interval)
        .start()
    )
    await_stream(query, processing_time=True)
    return read_batch_log(spark, log_path, _PREVIEW_SCHEMA).drop(BATCH_COL)


_PREVIEW_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("msg_timestamp", T.TimestampType())]
    + MESSAGE_VALUE_SCHEMA.fields
    + [T.StructField("corrupt", T.BooleanType())]
)


# Reference SQL (DuckDB, tables registered as views under their names) for
# scoring messages against the saved centres: message terms hashed into 20
# buckets, weighted by document frequencies of the stored 'asia' corpus,
# scaled to unit length and assigned to the nearest centre.
def _score_with_centers_sql() -> str:
    return f"""
WITH stop AS (SELECT list(word) AS words FROM stop_words),
store_docs AS (SELECT _id AS doc_id, {CLEAN_TEXT_SQL} AS t FROM article_store WHERE category = 'asia'),
store_terms AS (SELECT doc_id, unnest(list_filter({TOKENS_SQL}, lambda x: NOT list_contains(stop.words, lower(x)))) AS word
                FROM store_docs, stop),
msgs AS (SELECT msg_offset, link, {CLEAN_TEXT_SQL} AS t FROM ({DECODED_MESSAGES_SQL})
         WHERE msg_value IS NOT NULL AND NOT corrupt AND link IS NOT NULL),
msg_terms AS (SELECT msg_offset, unnest(list_filter({TOKENS_SQL}, lambda x: NOT list_contains(stop.words, lower(x)))) AS word
              FROM msgs, stop),
words AS (SELECT word FROM store_terms UNION SELECT word FROM msg_terms),{bucket_sql('words')},
n AS (SELECT count(*) AS n_docs FROM store_docs),
df AS (SELECT bucket, count(DISTINCT doc_id) AS df FROM store_terms JOIN buckets USING (word) GROUP BY bucket),
tf AS (SELECT msg_offset, bucket, count(*) AS tf FROM msg_terms JOIN buckets USING (word) GROUP BY msg_offset, bucket),
tfidf AS (SELECT tf.msg_offset, tf.bucket, tf.tf * ln((n.n_docs + 1.0) / (coalesce(df.df, 0) + 1.0)) AS tfidf
          FROM tf LEFT JOIN df USING (bucket), n),
norms AS (SELECT msg_offset, sqrt(sum(tfidf * tfidf)) AS norm FROM tfidf GROUP BY msg_offset),
weights AS (SELECT msg_offset, bucket, CASE WHEN norm > 0 THEN tfidf / norm ELSE 0.0 END AS weight
            FROM tfidf JOIN norms USING (msg_offset)),
dense AS (SELECT m.msg_offset, m.link, list(coalesce(w.weight, 0.0) ORDER BY b.bucket) AS features
          FROM msgs m CROSS JOIN (SELECT CAST(range AS INTEGER) AS bucket FROM range(20)) b
          LEFT JOIN weights w ON w.msg_offset = m.msg_offset AND w.bucket = b.bucket
          GROUP BY m.msg_offset, m.link),
dist AS (SELECT dense.msg_offset, dense.link, c.cluster_id, list_distance(dense.features, c.center) AS distance
         FROM dense CROSS JOIN cluster_centers c)
SELECT msg_offset, link, cluster_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_offset ORDER BY distance, cluster_id) AS rn FROM dist)
WHERE rn = 1
"""


SCORE_TOPIC_STREAM_WITH_CENTERS_SQL = _score_with_centers_sql()
