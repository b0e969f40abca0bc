"""Streaming jobs equal their batch counterparts, across a stop and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presswork.operators import messages as ops
from presswork.sources.tables import read_message_log
from presswork.streaming import jobs
from presswork.streaming.jobs import LogSource

PIECES = 4


def _landing(sf_dir: str, folder: str) -> list[str]:
    """Write the log as ``PIECES`` files in offset order; return their paths."""
    table = pq.read_table(os.path.join(sf_dir, "news_topic.parquet"))
    table = table.sort_by("msg_offset")
    n = table.num_rows
    paths = []
    os.makedirs(folder, exist_ok=True)
    for i in range(PIECES):
        part = table.slice(i * n // PIECES, (i + 1) * n // PIECES - i * n // PIECES)
        path = os.path.join(folder, f"log-{i}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _run_twice(job, spark, sf_dir, workdir, **kwargs):
    """Stream the first half of the files, stop, then restart on all of them."""
    staged = os.path.join(workdir, "staged")
    paths = _landing(sf_dir, staged)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    source = LogSource(fmt="parquet", location=landing, options={"maxFilesPerTrigger": "1"})
    target = os.path.join(workdir, "out")
    for p in paths[: PIECES // 2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    job(spark, sf_dir, target=target, source=source, **kwargs)
    for p in paths[PIECES // 2 :]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    return job(spark, sf_dir, target=target, source=source, **kwargs)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_message_log(spark, sf001)


def test_read_messages_exactly_once(spark, sf001, workdir, log):
    out = _run_twice(jobs.read_messages, spark, sf001, workdir)
    cols = ["msg_offset", "msg_timestamp", "msg_key", "msg_value"]
    assert _rows(out, cols) == _rows(log, cols)


def test_archive_partitions_by_utc_day(spark, sf001, workdir, log):
    out = _run_twice(jobs.archive_raw_messages, spark, sf001, workdir)
    assert out.count() == log.count()
    assert out.where(F.to_date(F.date_format("msg_timestamp", "yyyy-MM-dd")) != F.col("day")).count() == 0


def test_dedupe_equals_batch(spark, sf001, workdir, log):
    out = _run_twice(jobs.stream_dedupe_messages, spark, sf001, workdir)
    cols = ["msg_offset", "msg_timestamp", "msg_value"]
    assert _rows(out, cols) == _rows(ops.first_occurrences(log), cols)


def test_ingest_equals_batch(spark, sf001, workdir, log):
    out = _run_twice(jobs.topic_to_store_ingest, spark, sf001, workdir)
    batch = ops.latest_update_per_link(ops.good_updates(log))
    cols = ["link", "msg_offset", "title", "date"]
    assert _rows(out, cols) == _rows(batch, cols)
    quarantined = spark.read.parquet(os.path.join(workdir, "out", "quarantine"))
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "corrupt", "missing_field"}


def test_category_counts_equal_batch(spark, sf001, workdir, log):
    out = _run_twice(jobs.stream_category_counts, spark, sf001, workdir)
    decoded = ops.with_decoded(log).where(F.col("msg_value").isNotNull() & ~F.col("corrupt") & F.col("category").isNotNull())
    batch = decoded.groupBy("category").agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("link").alias("n_links"))
    cols = ["category", "n_messages", "n_links"]
    assert _rows(out, cols) == _rows(batch, cols)


def test_quarantine_stream_equals_batch(spark, sf001, workdir, log):
    out = _run_twice(jobs.stream_quarantine_messages, spark, sf001, workdir)
    cols = ["msg_offset", "reason"]
    assert _rows(out, cols) == _rows(ops.quarantine_messages(log), cols)


def test_stream_scoring_equals_batch(spark, sf001, workdir, log):
    from presswork.plans.analysis import train_cluster_model_job
    from presswork.sources.models import load_model

    model_path = os.path.join(workdir, "model")
    train_cluster_model_job(spark, sf001, model_path).count()
    out = _run_twice(jobs.score_topic_stream, spark, sf001, workdir, model_path=model_path)
    docs = ops.usable_messages(ops.with_decoded(log)).select("msg_offset", "link", "article")
    batch = load_model(model_path).transform(docs)
    cols = ["msg_offset", "prediction"]
    assert _rows(out, cols) == _rows(batch.withColumn("prediction", F.col("prediction").cast("int")), cols)


def test_pages_to_topic_restart(spark, sf001, workdir):
    from presswork.operators import extract

    table = pq.read_table(os.path.join(sf001, "site_pages.parquet"))
    landing = os.path.join(workdir, "pages")
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    target = os.path.join(workdir, "out")
    jobs.stream_pages_to_topic(spark, sf001, landing=landing, target=target)
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    out = jobs.stream_pages_to_topic(spark, sf001, landing=landing, target=target)
    pages = spark.read.parquet(os.path.join(sf001, "site_pages.parquet"))
    expected = extract.extract_articles(extract.parse_pages(extract.successful_fetches(pages)))
    assert sorted(r.page_id for r in out.collect()) == sorted(r.page_id for r in expected.collect())
    decoded = ops.decode_messages(out.withColumnRenamed("page_id", "msg_offset"))
    assert decoded.where("corrupt").count() == 0


def test_pages_stream_equals_batch(spark, sf001, workdir):
    from presswork.sources.tables import read_pages, read_pages_stream
    from presswork.streaming.sinks import await_stream, start_file_sink

    stream = read_pages_stream(spark, os.path.join(sf001, "site_pages.parquet"))
    await_stream(start_file_sink(stream, os.path.join(workdir, "p"), os.path.join(workdir, "cp")))
    back = spark.read.parquet(os.path.join(workdir, "p"))
    cols = ["page_id", "url", "fetched_at", "http_status", "content_type", "html"]
    assert _rows(back, cols) == _rows(read_pages(spark, sf001), cols)


def test_publish_stream_sends_each_row_once(spark, sf001, workdir):
    from presswork.plans import store

    table = pq.read_table(os.path.join(sf001, "article_store.parquet"))
    landing = os.path.join(workdir, "articles")
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    target = os.path.join(workdir, "out")
    jobs.publish_articles_stream(spark, sf001, landing=landing, target=target)
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    streamed = jobs.publish_articles_stream(spark, sf001, landing=landing, target=target)
    batch = store.publish_articles(spark, sf001)
    assert _rows(streamed, ["_id", "msg_value"]) == _rows(batch, ["_id", "msg_value"])


def test_store_reads_the_same_from_json(spark, sf001, workdir):
    from presswork.plans import store

    store.read_articles(spark, sf001, category=None).write.json(os.path.join(workdir, "json"))
    from presswork.sources.articles import read_articles

    again = read_articles(spark, os.path.join(workdir, "json"), "asia", fmt="json")
    cols = ["_id", "link", "category", "title", "author", "date", "article"]
    assert _rows(again, cols) == _rows(store.read_articles(spark, sf001), cols)


def test_topic_counts_equal_batch(spark, sf001, workdir):
    from presswork.functions.dates import utc_day

    out = _run_twice(jobs.stream_topic_counts, spark, sf001, workdir)
    scored = jobs.score_topic_stream_with_centers(spark, sf001).join(read_message_log(spark, sf001), "msg_offset")
    batch = scored.groupBy(utc_day(F.col("msg_timestamp")).alias("day"), "cluster_id").agg(F.count("*").alias("n_messages"))
    cols = ["day", "cluster_id", "n_messages"]
    assert _rows(out, cols) == _rows(batch, cols)


def test_dedupe_tells_partitions_with_the_same_offsets_apart(spark, sf001, workdir):
    rows = [(0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (1, 1, "a"), (2, 1, "d")]
    log = spark.createDataFrame(rows, "msg_offset long, topic_partition int, msg_value string")
    log.selectExpr("*", "timestamp'2015-01-01' msg_timestamp", "string(null) msg_key").write.parquet(f"{workdir}/log")
    source = LogSource(fmt="parquet", location=f"{workdir}/log")
    out = jobs.stream_dedupe_messages(spark, sf001, target=f"{workdir}/out", source=source)
    assert _rows(out, ["msg_offset", "msg_value"]) == [(0, "a"), (0, "b"), (1, "c"), (2, "d")]


def test_publishing_to_a_topic_reads_nothing_back(spark, sf001, monkeypatch):
    from presswork.plans import store
    from presswork.sources import messages

    sent = []
    monkeypatch.setattr(messages, "publish", lambda frame, fmt, location, *a, **k: sent.append((fmt, location)))
    out = store.publish_articles(spark, sf001, fmt="kafka", location="news")
    assert sent == [("kafka", "news")] and out.columns == ["_id", "msg_key", "msg_value"]


def test_ids_travel_as_binary_headers(spark):
    from presswork.sources.messages import _kafka_frame

    for kind in ("string", "bigint"):
        frame = _kafka_frame(spark.sql(f"SELECT cast(7 AS {kind}) AS id, string(null) msg_key, '{{}}' msg_value"), "id")
        assert bytes(frame.first().headers[0].value) == b"7"


def test_article_table_finds_the_empty_category(spark, workdir):
    from presswork.sources.articles import append_articles, read_article_table

    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "asia")], "link string, category string")
    append_articles(rows, f"{workdir}/t")
    assert [r.link for r in read_article_table(spark, f"{workdir}/t", "").collect()] == ["a"]
