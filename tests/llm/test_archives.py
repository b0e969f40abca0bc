from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from presswork.llm.archives import MAGIC, archive_pages, follow_links, read_archives, write_archives

PAGES = "page_id long, url string, html string"


def expected(pages):
    """pages: (page_id, html)."""
    ids = defaultdict(list)
    for page, html in pages:
        ids[html or ""].append(page)
    out = []
    for page, html in pages:
        data = (html or "").encode()
        known = [i for i in ids[html or ""] if i is not None]
        first = min(known) if known and len(data) >= 100 and len(ids[html or ""]) > 1 else page
        revisit = page != first
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


def described(records):
    return sorted(map(tuple, records.select("page_id", "payload_bytes", "digest", "record_type", "refers_to").collect()), key=str)


def odd_pages():
    # Made-up pages that look like archives themselves.
    fake = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["x" * 120, "x" * 120, None, "", "short", "short", fake * 3, "é" * 70 + fake, MAGIC, MAGIC * 5 + "\r\n\r\n", "漢" * 60000, fake * 3, "\r\n\r\n", "\n"]
    return [(50 - i, f"http://a.example/{i} b\r\n", text) for i, text in enumerate(html)] + [(None, None, "y"), (7, None, "z"), (7, None, "z")]


@pytest.mark.parametrize("compression, split", [("gzip", "128m"), ("none", "1000b")])
def test_round_trip_of_pages_that_contain_records(spark, workdir, compression, split):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, split)
    try:
        pages = odd_pages()
        write_archives(spark.createDataFrame(pages, PAGES).coalesce(1).withColumn("digest", F.lit(1)), f"{workdir}/a", compression)
        records = read_archives(spark, f"{workdir}/a")
        assert described(records) == expected([(i, h) for i, _, h in pages])
        payloads = {r.page_id: bytes(r.payload).decode() for r in records.collect() if r.payload is not None}
        assert all(payloads[i] == (h or "") for i, _, h in pages if i in payloads)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_links_are_followed_from_the_start_only(spark):
    rows = [("f", i, i + 1) for i in range(1, 100)] + [("f", 500, 501), ("f", 501, 3), ("g", 1, 7), ("g", 5, 6), ("h", 1, None)]
    got = follow_links(spark.createDataFrame(rows, "file string, at long, next long"), 1).collect()
    assert sorted(map(tuple, got)) == [("f", i) for i in range(1, 100)] + [("g", 1), ("h", 1)]


def test_whole_table_and_empty_table(spark, odd, workdir):
    rows = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    assert sorted(map(tuple, archive_pages(spark, odd).collect()), key=str) == expected([tuple(r) for r in rows])
    write_archives(spark.createDataFrame([], PAGES), f"{workdir}/none")
    assert read_archives(spark, f"{workdir}/none").count() == 0
