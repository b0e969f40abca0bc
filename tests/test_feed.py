"""The feed service: idle, stopped, restarted, cut off in the middle of a batch."""

from __future__ import annotations

import os
import threading
import time

import pyarrow.parquet as pq
import pytest

from presswork.config import DEFAULT_CATEGORY
from presswork.operators.extract import extract_articles, parse_pages, successful_fetches
from presswork.operators.messages import encode_messages
from presswork.sources.tables import read_pages
from presswork.streaming import feed as feeds
from presswork.streaming.jobs import center_labeller


@pytest.fixture(scope="module")
def expected(spark, sf001):
    """All records of the pages table as messages and as labels, made in one batch."""
    records = extract_articles(parse_pages(successful_fetches(read_pages(spark, sf001))))
    messages = encode_messages(records, keep=("page_id",)).select("page_id", "msg_key", "msg_value")
    labels = center_labeller(spark, sf001, DEFAULT_CATEGORY)(records.select("page_id", "link", "article"))
    return sorted(map(tuple, messages.collect())), sorted(map(tuple, labels.collect()))


def _land(sf001, landing, part, parts=3):
    """Put one part of the pages table into the landing folder, under its final name at once."""
    table = pq.read_table(os.path.join(sf001, "site_pages.parquet"))
    first, end = part * table.num_rows // parts, (part + 1) * table.num_rows // parts
    os.makedirs(landing, exist_ok=True)
    pq.write_table(table.slice(first, end - first), f"{landing}/.part-{part}")
    os.rename(f"{landing}/.part-{part}", f"{landing}/part-{part}.parquet")


def _content(feed):
    return sorted(map(tuple, feed.messages().collect())), sorted(map(tuple, feed.labels().collect()))


def test_pages_landing_while_idle_and_after_a_restart(spark, sf001, workdir, expected):
    landing = f"{workdir}/landing"
    _land(sf001, landing, 0)
    feed = feeds.ArticleFeed(spark, sf001, landing, f"{workdir}/feed", interval="200 milliseconds").start()
    feed.wait_until_idle()
    some = feed.labels().count()
    time.sleep(1)
    assert feed.query.isActive and 0 < some < len(expected[1])  # nothing waits, and the service still runs
    _land(sf001, landing, 1)
    feed.wait_until_idle()
    assert feed.labels().count() > some
    feed.stop()
    assert not feed.query.isActive
    _land(sf001, landing, 2)
    again = feeds.ArticleFeed(spark, sf001, landing, f"{workdir}/feed", interval="200 milliseconds").start()
    again.wait_until_idle()
    again.stop()
    assert _content(again) == expected


def test_stop_lets_the_current_batch_end_and_refuses_the_next(spark, sf001, workdir, expected, monkeypatch):
    landing, began = f"{workdir}/landing", threading.Event()
    for part in range(3):
        _land(sf001, landing, part)
    write = feeds.write_batch

    def slow_write(*args, **kwargs):
        began.set()
        time.sleep(1)
        write(*args, **kwargs)

    monkeypatch.setattr(feeds, "write_batch", slow_write)
    one_file = {"maxFilesPerTrigger": "1"}
    feed = feeds.ArticleFeed(spark, sf001, landing, f"{workdir}/feed", "0 seconds", page_options=one_file).start()
    assert began.wait(60)
    feed.stop()
    messages, labels = _content(feed)
    assert 0 < len(messages) == len(labels) < len(expected[1])  # whole batches in both sinks
    monkeypatch.setattr(feeds, "write_batch", write)
    feed.start().wait_until_idle()
    feed.stop()
    assert _content(feed) == expected


def test_batch_cut_off_between_its_sinks_is_completed_once(spark, sf001, workdir, expected, monkeypatch):
    landing = f"{workdir}/landing"
    for part in range(3):
        _land(sf001, landing, part)
    write = feeds.write_batch

    def fail_on_labels(df, path, *args, **kwargs):
        if path.endswith("labels"):
            raise OSError("made-up failure between the two sinks")
        write(df, path, *args, **kwargs)

    feed = feeds.ArticleFeed(spark, sf001, landing, f"{workdir}/feed", "0 seconds")
    monkeypatch.setattr(feeds, "write_batch", fail_on_labels)
    with pytest.raises(Exception, match="between the two sinks"):
        feed.start().wait_until_idle()
    assert feed.messages().count() and not feed.labels().count()
    monkeypatch.setattr(feeds, "write_batch", write)
    feed.start().wait_until_idle()
    feed.stop()
    assert _content(feed) == expected


def test_whole_table_equals_its_batch_version(spark, sf001, expected):
    assert sorted(map(tuple, feeds.live_article_feed(spark, sf001).collect())) == expected[1]
