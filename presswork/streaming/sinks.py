"""Durable, exactly-once streaming outputs.

Append-only results use Spark's file sink: with a checkpoint, its metadata
log (``_spark_metadata``) makes each micro-batch's files visible exactly once,
and readers of the folder see only committed files.

Results that depend on earlier batches (de-duplication, upserts, running
counts) go through ``foreachBatch`` into a *batch log*: a Parquet table
partitioned by ``batch_id``. A micro-batch replayed after a failure carries
the same id; if its folder is already there the replay writes nothing, so
every batch lands once and no file is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources.tables import path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as the folder ``batch_id=<id>`` of the log at ``path``.

    The rows are written to a staging folder, which readers skip, and renamed
    when they are complete. So the batch is there as a whole or not at all; if
    it is, an earlier attempt landed it and a replay writes nothing.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    dest = f"{root}/{BATCH_COL}={int(batch_id)}"
    if path_exists(spark, dest):
        return
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(staged)
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(staged)
    file_system = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not file_system.rename(source, jvm.org.apache.hadoop.fs.Path(dest)):
        raise OSError(f"could not move the finished batch to {dest}")


def read_batch_log(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """Rows of a batch log, optionally only batches before ``before``.

    Returns an empty frame of ``schema`` (plus ``batch_id``) when nothing was
    written yet. The batch filter prunes partitions.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(int(before)))
    return df


def await_stream(query, processing_time: bool = False) -> None:
    """Block until a started query has processed everything available.

    ``availableNow`` queries stop by themselves; a processing-time query is
    drained with ``processAllAvailable`` and then stopped.
    """
    if processing_time:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_cols: tuple[str, ...] = (),
    trigger: dict | None = None,
):
    """Start an append-only, exactly-once file sink."""
    writer = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return writer.start()
