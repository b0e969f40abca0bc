"""Copies of the article collection in both directions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presswork.plans.store import copy_article_collection
from presswork.schemas import STORED_ARTICLE_SCHEMA
from presswork.sources.collections import Collection, check_copy, copy_collection, table_fingerprint
from presswork.sources.tables import read_store

# Made-up articles that differ in what a careless copy would make equal.
ROWS = [
    ("a1", "http://x/1", "asia", "", None, "", []),
    ("a2", "http://x/1", "asia", None, "", None, None),
    ("a3", "http://x/1", "", "line\nbreak   \x00", "By \\ \"É\"", "853", [None, "", " ", "漢\r\n"]),
    ("a4", "http://x/1", None, "﻿", "\t", "null", ["null", None]),
    ("a5", "http://x/1", "853", "{}", "[]", "853", [""]),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["json", "parquet", "table"])
def test_there_and_back(spark, workdir, fmt):
    articles = spark.createDataFrame(ROWS, STORED_ARTICLE_SCHEMA)
    first = Collection(workdir, "table", name="first")
    first.fill(articles)
    between = Collection(workdir, fmt, name="between")
    assert _rows(copy_collection(spark, first, between)) == sorted(ROWS, key=repr)
    back = Collection(workdir, "table", name="back")
    assert _rows(copy_collection(spark, between, back)) == sorted(ROWS, key=repr)
    with pytest.raises(ValueError, match="there already"):
        copy_collection(spark, first, back)


def test_whole_store_there_and_back(spark, sf001, workdir):
    documents = Collection(workdir, "json", name="documents", options={"compression": "gzip"})
    copy_article_collection(spark, sf001, target=documents)
    again = copy_article_collection(spark, sf001, documents, Collection(f"{workdir}/table", "table"))
    assert table_fingerprint(again) == table_fingerprint(read_store(spark, sf001))


def test_any_difference_is_found(spark):
    original = spark.createDataFrame(ROWS, STORED_ARTICLE_SCHEMA)
    check_copy(original, original.orderBy(F.desc("_id")).repartition(3))
    first = F.col("_id") == "a1"
    for copy in (
        original.where(~first),
        original.union(original.where(first)),
        original.where(~first).union(original.where("_id = 'a2'")),  # as many rows, one missing and one repeated
        original.withColumn("title", F.when(~first, F.col("title"))),  # '' became null
        original.withColumn("article", F.when(~first, F.col("article"))),  # [] became null
        original.withColumn("article", F.array_compact("article")),
    ):
        with pytest.raises(ValueError, match="differs from its source"):
            check_copy(original, copy)
    empty = original.limit(0)
    check_copy(empty, empty)
