"""Declared schemas. Every reader passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Fetched web pages: one row per fetch.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# The six fields of an article record, in record order.
ARTICLE_FIELDS = ["link", "category", "title", "author", "date", "article"]

ARTICLE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS[:-1]]
    + [T.StructField("article", T.ArrayType(T.StringType()))]
)

# A stored article: the record plus the collection's document id.
STORED_ARTICLE_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + ARTICLE_SCHEMA.fields)

# The message log: one row per message, as a topic delivers it.
MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

# JSON value of a message: the article plus the producer name.
MESSAGE_VALUE_SCHEMA = T.StructType(ARTICLE_SCHEMA.fields + [T.StructField("spider", T.StringType())])

CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

PROBE_WORDS_SCHEMA = T.StructType(
    [T.StructField("probe_id", T.LongType()), T.StructField("word", T.StringType())]
)

PROBE_SENTENCES_SCHEMA = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
    ]
)
