"""Message sinks and sources: a topic (Kafka connector) or a folder of text files.

A message is ``(msg_key, msg_value)``. In a text folder each line is a JSON
envelope ``{"key": ..., "value": ..., "id": ...}``; ``id`` plays the role of a
Kafka header and carries the source row's id for auditing, outside the value.
The Kafka paths need the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.schemas import MESSAGE_LOG_SCHEMA
from presswork.sources.tables import read_file_stream

ENVELOPE_SCHEMA = "key string, value string, id string"


def _kafka_frame(messages: DataFrame, id_col: str | None) -> DataFrame:
    cols = [F.col("msg_key").cast("string").alias("key"), F.col("msg_value").alias("value")]
    if id_col:
        header = F.struct(F.lit("id").alias("key"), F.col(id_col).cast("string").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return messages.select(*cols)


def text_envelopes(messages: DataFrame, id_col: str | None) -> DataFrame:
    """Messages in the columns that a text folder keeps of them."""
    cols = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if id_col:
        cols.append(F.col(id_col).cast("string").alias("id"))
    return messages.select(*cols)


def publish(
    messages: DataFrame,
    fmt: str,
    location: str,
    options: dict[str, str] | None = None,
    id_col: str | None = None,
) -> None:
    """Append messages to a Kafka topic (``location`` is the topic) or a text folder."""
    options = dict(options or {})
    if fmt == "kafka":
        frame = _kafka_frame(messages, id_col)
        writer = frame.write.format("kafka").option("topic", location).options(**options)
        if id_col:
            writer = writer.option("includeHeaders", "true")
        writer.save()
    elif fmt == "text":
        text_envelopes(messages, id_col).write.mode("append").options(**options).json(location)
    else:
        raise ValueError(f"unknown message sink format {fmt!r}; use 'kafka' or 'text'")


def publish_stream(
    messages: DataFrame,
    fmt: str,
    location: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
    id_col: str | None = None,
    trigger: dict | None = None,
):
    """Start a stream that appends messages exactly once (checkpointed)."""
    options = dict(options or {})
    if fmt == "kafka":
        frame = _kafka_frame(messages, id_col)
        writer = frame.writeStream.format("kafka").option("topic", location).options(**options)
    elif fmt == "text":
        frame = text_envelopes(messages, id_col)
        writer = frame.writeStream.format("json").option("path", location).options(**options)
    else:
        raise ValueError(f"unknown message sink format {fmt!r}; use 'kafka' or 'text'")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_published(spark: SparkSession, location: str, id_col: str = "_id") -> DataFrame:
    """Read a text-folder topic back as ``(id, msg_key, msg_value)``."""
    env = spark.read.schema(ENVELOPE_SCHEMA).json(location)
    return env.select(F.col("id").alias(id_col), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def read_message_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    location: str | None = None,
    topic: str | None = None,
    servers: str | None = None,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the message log as a stream of ``MESSAGE_LOG_SCHEMA`` rows.

    ``kafka`` subscribes to ``topic`` at ``servers`` from ``starting_offsets``
    (committed progress lives in the query's checkpoint). ``parquet`` or
    ``json`` read a landing folder of log files with the declared schema;
    ``location`` may name one file inside the folder. File sources start at
    the earliest file.
    """
    options = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("kafka.bootstrap.servers", servers)
            .option("startingOffsets", starting_offsets)
            .options(**options)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
    return read_file_stream(spark, fmt, location, MESSAGE_LOG_SCHEMA, options)
