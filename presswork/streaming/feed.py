"""The news feed as a service: landed pages become published messages and topic labels until it is told to stop."""

from __future__ import annotations

import threading
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.config import DEFAULT_CATEGORY, DEFAULT_SPIDER, new_work_dir, table_path
from presswork.operators.extract import extract_articles, parse_pages
from presswork.operators.messages import encode_messages
from presswork.operators.pages import is_success
from presswork.sources import messages as msg_io
from presswork.sources.tables import read_pages_stream
from presswork.streaming.jobs import center_labeller
from presswork.streaming.sinks import BATCH_COL, read_batch_log, write_batch

LABELS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)
_REFUSED = "the feed was told to stop before this micro-batch began"


class ArticleFeed:
    """Reads new page files from ``landing`` every ``interval`` and feeds two sinks from one parse of each page.

    Every page with an article record is published as one message, to the text
    folder or Kafka topic ``location`` (``fmt``), and labelled with the nearest
    saved cluster centre in the batch log ``labels`` below ``target``. While no
    page waits, the service idles. It resumes from the checkpoint below
    ``target``: a batch that was cut off runs again with the same pages, and a
    sink that had already taken it keeps what it has. Only a Kafka topic may
    then get messages twice, which carry the same page id in their headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        landing: str,
        target: str,
        interval: str = "2 seconds",
        fmt: str = "text",
        location: str | None = None,
        options: dict[str, str] | None = None,
        page_options: dict[str, str] | None = None,
        category: str = DEFAULT_CATEGORY,
        spider: str = DEFAULT_SPIDER,
    ):
        self.spark, self.landing, self.target, self.interval = spark, landing, target, interval
        self.fmt, self.location, self.options = fmt, location or f"{target}/topic", options
        self.page_options, self.spider = page_options, spider
        self.label = center_labeller(spark, tables_dir, category)
        self.query = None
        self._stopping = threading.Event()

    def _handle(self, pages: DataFrame, batch_id: int) -> None:
        if self._stopping.is_set():
            raise RuntimeError(_REFUSED)
        records = extract_articles(parse_pages(pages.where(is_success()))).persist()
        try:
            messages = encode_messages(records, self.spider, keep=("page_id",))
            if self.fmt == "text":
                write_batch(msg_io.text_envelopes(messages, "page_id"), self.location, batch_id, fmt="json")
            else:
                msg_io.publish(messages, self.fmt, self.location, self.options, id_col="page_id")
            labelled = self.label(records.select("page_id", "link", "article"))
            write_batch(labelled.select(*LABELS.names), f"{self.target}/labels", batch_id)
        finally:
            records.unpersist()

    def start(self) -> ArticleFeed:
        """Start, or go on from where the service last stopped."""
        self._stopping.clear()
        pages = read_pages_stream(self.spark, self.landing, options=self.page_options)
        self.query = (
            pages.writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(processingTime=self.interval)
            .start()
        )
        return self

    def wait_until_idle(self) -> None:
        """Block until all pages that have landed are processed."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop after the current micro-batch.

        A batch that begins after the request is refused before it writes
        anything, and is taken up by the next start.
        """
        self._stopping.set()
        while self.query.isActive and self.query.status["isTriggerActive"]:
            time.sleep(0.05)
        self.query.stop()
        try:
            self.query.awaitTermination()
        except StreamingQueryException as error:
            if _REFUSED not in str(error):
                raise

    def labels(self) -> DataFrame:
        """``(page_id, link, cluster_id, distance)`` of every record published so far."""
        return read_batch_log(self.spark, f"{self.target}/labels", LABELS).drop(BATCH_COL)

    def messages(self) -> DataFrame:
        """``(page_id, msg_key, msg_value)`` of the messages in a text folder."""
        back = msg_io.read_published(self.spark, self.location, id_col="page_id")
        return back.select(F.col("page_id").cast("long").alias("page_id"), "msg_key", "msg_value")


def live_article_feed(
    spark: SparkSession,
    tables_dir: str,
    landing: str | None = None,
    target: str | None = None,
    interval: str = "2 seconds",
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Run the feed over everything that has landed, stop it, and return the labels.

    ``landing`` defaults to the pages table. To keep the service running, use :class:`ArticleFeed` itself.
    """
    target = target or new_work_dir(spark, "feed")
    feed = ArticleFeed(spark, tables_dir, landing or table_path(tables_dir, "site_pages"), target, interval, category=category)
    feed.start()
    try:
        feed.wait_until_idle()
    finally:
        feed.stop()
    return feed.labels()
