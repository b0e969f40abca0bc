"""Operators over the message log: encode, decode, quarantine and upserts.

These are plain DataFrame functions, so the streaming jobs apply the same
code to each micro-batch that the batch jobs apply to the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.config import DEFAULT_SPIDER
from presswork.functions.messages import DECODED_FIELDS, decoded_fields, encode_value, null_key, parse_value
from presswork.functions.text import any_field_missing
from presswork.schemas import ARTICLE_FIELDS


def encode_messages(records: DataFrame, spider: str | None = DEFAULT_SPIDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(msg_key, msg_value)`` per record: a null key and the record as JSON."""
    return records.select(
        *keep,
        null_key().alias("msg_key"),
        encode_value(F.lit(spider) if spider is not None else None).alias("msg_value"),
    )


def decode_messages(log: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Article fields, ``spider`` and ``corrupt`` decoded from each ``msg_value``."""
    return with_decoded(log).select(*keep, *DECODED_FIELDS, "corrupt")


def with_decoded(log: DataFrame) -> DataFrame:
    """The log's own columns plus the decoded fields and ``corrupt``.

    The optimizer copies plain expressions into every filter and field that
    reads them, but never a generator: exploding an array of one element keeps
    it to one parse per message.
    """
    value = F.col("msg_value")
    parsed = log.select("*", F.explode(F.array(parse_value(value))).alias("_parsed"))
    return parsed.select(*log.columns, *decoded_fields(value, F.col("_parsed")))


def quarantine_reason(null_value: str = "null_value", corrupt: str = "corrupt", no_link: str = "no_link"):
    """First reason a decoded message is unusable, or null when it is usable."""
    return (
        F.when(F.col("msg_value").isNull(), F.lit(null_value))
        .when(F.col("corrupt"), F.lit(corrupt))
        .when(F.col("link").isNull() | (F.col("link") == ""), F.lit(no_link))
    )


def quarantine_messages(log: DataFrame) -> DataFrame:
    """Unusable messages with the first reason that applies."""
    decoded = with_decoded(log).withColumn("reason", quarantine_reason())
    return decoded.where(F.col("reason").isNotNull()).select("msg_offset", "reason", "msg_value")


def usable_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages with a value, not corrupt, and with a link."""
    return decoded.where(F.col("msg_value").isNotNull() & ~F.col("corrupt") & F.col("link").isNotNull())


def bad_message_reason():
    """Why a message cannot update the store: null, corrupt, or a missing field."""
    return (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("corrupt"), F.lit("corrupt"))
        .when(any_field_missing(), F.lit("missing_field"))
    )


def value_digest(value):
    """SHA-256 of a message value, as 32 bytes."""
    return F.unhex(F.sha2(value, 256))


def first_occurrences(log: DataFrame) -> DataFrame:
    """Each distinct non-null ``msg_value`` at its smallest offset.

    Grouping is on the 32-byte SHA-256 digest of the value, so the shuffle
    key stays small however long the message is; partial aggregation
    collapses redeliveries before the shuffle.
    """
    return (
        log.where(F.col("msg_value").isNotNull())
        .groupBy(value_digest(F.col("msg_value")).alias("value_digest"))
        .agg(F.min(F.struct("msg_offset", "msg_timestamp", "msg_value")).alias("m"))
        .select("value_digest", "m.msg_offset", "m.msg_timestamp", "m.msg_value")
    )


def latest_update_per_link(updates: DataFrame) -> DataFrame:
    """Per link, the update with the greatest offset."""
    cols = ["msg_offset"] + ARTICLE_FIELDS
    return (
        updates.groupBy("link")
        .agg(F.max(F.struct(*cols)).alias("u"))
        .select(*[F.col(f"u.{c}").alias(c) for c in ARTICLE_FIELDS], F.col("u.msg_offset").alias("msg_offset"))
    )


def good_updates(log: DataFrame) -> DataFrame:
    """Store updates from a message log: first occurrences of values whose six fields are all present."""
    firsts = first_occurrences(log)
    decoded = with_decoded(firsts)
    return decoded.where(bad_message_reason().isNull())


def most_updated_links(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` links with the most usable messages, with versions and time range.

    Versions are counted on a digest of the value. The ranking is a top-k
    limit, which keeps ``top`` rows per partition before the final merge, so
    no task ever sorts all links.
    """
    msgs = usable_messages(with_decoded(log))
    per_value = msgs.groupBy("link", value_digest(F.col("msg_value")).alias("value_digest")).agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_timestamp").alias("lo"), F.max("msg_timestamp").alias("hi")
    )
    per_link = per_value.groupBy("link").agg(
        F.sum("n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    leaders = per_link.orderBy(F.col("n_messages").desc(), F.col("link").asc()).limit(top)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("link").asc())
    return leaders.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "link", "n_messages", "n_versions", "first_ts", "last_ts"
    )
