"""Batch jobs over the message log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.config import new_work_dir
from presswork.operators import messages as ops
from presswork.sources.tables import read_message_log


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article fields of every message, with malformed values flagged, not failed."""
    return ops.decode_messages(read_message_log(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write unusable messages, with their reason, to their own table and read it back."""
    target = target or new_work_dir(spark, "quarantine")
    ops.quarantine_messages(read_message_log(spark, tables_dir)).write.mode("append").parquet(target)
    return spark.read.schema("msg_offset long, reason string, msg_value string").parquet(target)


def most_updated_links(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The links with the most usable messages, with their versions and time range."""
    return ops.most_updated_links(read_message_log(spark, tables_dir), top)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the message-log jobs that need no JSON decoding.

READ_MESSAGES_SQL = "SELECT msg_offset, msg_timestamp, msg_key, msg_value FROM news_topic"

ARCHIVE_RAW_MESSAGES_SQL = """
SELECT msg_offset, topic_partition, msg_timestamp, msg_key, msg_value,
       CAST(timezone('UTC', msg_timestamp) AS DATE) AS day
FROM news_topic
"""

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT msg_offset, msg_timestamp, msg_value FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_value ORDER BY msg_offset) AS rn
  FROM news_topic WHERE msg_value IS NOT NULL)
WHERE rn = 1
"""

# Decoding in DuckDB: a value is usable JSON when it parses as an object; a
# field of the wrong JSON type is null and makes the row corrupt.
_STRING_FIELDS = ["link", "category", "title", "author", "date", "spider"]
_FIELD_SQL = ",\n  ".join(
    f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j ->> '$.{f}' END AS {f}"
    for f in _STRING_FIELDS
)
_WRONG_TYPE_SQL = " OR ".join(
    f"coalesce(json_type(j, '$.{f}') NOT IN ('VARCHAR', 'NULL'), false)" for f in _STRING_FIELDS
)
DECODED_MESSAGES_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value END AS parsed FROM news_topic),
m AS (
  SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS j FROM v)
SELECT msg_offset, msg_timestamp, msg_value,
  {_FIELD_SQL},
  CASE WHEN json_type(j, '$.article') = 'ARRAY' THEN CAST(json_extract(j, '$.article') AS VARCHAR[]) END AS article,
  msg_value IS NOT NULL AND (j IS NULL OR {_WRONG_TYPE_SQL}
      OR coalesce(json_type(j, '$.article') NOT IN ('ARRAY', 'NULL'), false)) AS corrupt
FROM m
"""

DECODE_MESSAGES_SQL = f"""
SELECT msg_offset, link, category, title, author, date, article, spider, corrupt FROM ({DECODED_MESSAGES_SQL})
"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT msg_offset, reason, msg_value FROM (
  SELECT msg_offset, msg_value,
         CASE WHEN msg_value IS NULL THEN 'null_value'
              WHEN corrupt THEN 'corrupt'
              WHEN link IS NULL OR link = '' THEN 'no_link' END AS reason
  FROM ({DECODED_MESSAGES_SQL}))
WHERE reason IS NOT NULL
"""

MOST_UPDATED_LINKS_SQL = f"""
WITH usable AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE msg_value IS NOT NULL AND NOT corrupt AND link IS NOT NULL),
per_link AS (SELECT link, count(*) AS n_messages, count(DISTINCT msg_value) AS n_versions,
                    min(msg_timestamp) AS first_ts, max(msg_timestamp) AS last_ts
             FROM usable GROUP BY link)
SELECT rank, link, n_messages, n_versions, first_ts, last_ts FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY n_messages DESC, link ASC) AS INTEGER) AS rank FROM per_link)
WHERE rank <= 20
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n_messages, count(DISTINCT link) AS n_links
FROM ({DECODED_MESSAGES_SQL})
WHERE msg_value IS NOT NULL AND NOT corrupt AND category IS NOT NULL
GROUP BY category
"""

_GOOD_FIRSTS_SQL = f"""
SELECT * FROM ({DECODED_MESSAGES_SQL}) d
WHERE msg_value IS NOT NULL AND NOT corrupt
  AND msg_offset = (SELECT min(o.msg_offset) FROM news_topic o WHERE o.msg_value = d.msg_value)
  AND coalesce(link, '') <> '' AND coalesce(category, '') <> '' AND coalesce(title, '') <> ''
  AND coalesce(author, '') <> '' AND coalesce(date, '') <> '' AND coalesce(len(article), 0) > 0
"""

TOPIC_TO_STORE_INGEST_SQL = f"""
SELECT link, category, title, author, date, article, msg_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY msg_offset DESC) AS rn FROM ({_GOOD_FIRSTS_SQL}))
WHERE rn = 1
"""
