"""Article tables: the category-partitioned store, snapshots and text dumps.

Stored tables are partitioned by ``category_key``, a copy of ``category``.
The original column stays in the data files, so values that a directory name
cannot hold exactly ('' and null share Hive's default partition; a category
like '853' would be read back as a number) come back unchanged, while
category filters still prune directories.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.schemas import STORED_ARTICLE_SCHEMA
from presswork.sources.tables import read_table

PARTITION_COL = "category_key"
_TABLE_SCHEMA = T.StructType(STORED_ARTICLE_SCHEMA.fields + [T.StructField(PARTITION_COL, T.StringType())])


def read_articles(
    spark: SparkSession,
    location: str,
    category: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a collection with the declared schema; the category filter reaches the source.

    For Parquet the equality appears under ``PushedFilters`` and skips row
    groups; connector formats receive it as a source filter.
    """
    df = read_table(spark, location, STORED_ARTICLE_SCHEMA, fmt, options)
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    return df


def append_articles(records: DataFrame, target: str) -> None:
    """Append records to the category-partitioned table; existing files are never touched.

    Records are range-partitioned by category and link first: each category
    gets few files, and a very large one is split among several tasks.
    """
    cols = [f.name for f in STORED_ARTICLE_SCHEMA.fields if f.name in records.columns]
    (
        records.select(*cols, F.col("category").alias(PARTITION_COL))
        .repartitionByRange("category", "link")
        .write.mode("append")
        .partitionBy(PARTITION_COL)
        .parquet(target)
    )


def read_article_table(spark: SparkSession, location: str, category: str | None = None) -> DataFrame:
    """Read a table written by :func:`append_articles` (one category prunes to its folder)."""
    df = spark.read.schema(_TABLE_SCHEMA).parquet(location)
    if category is not None:
        # '' and null share a folder, which reads back as null.
        df = df.where(F.col(PARTITION_COL).eqNullSafe(F.lit(category or None)) & (F.col("category") == F.lit(category)))
    cols = [c for c in df.columns if c != PARTITION_COL]
    return df.select(*cols)


def write_snapshot(df: DataFrame, target: str) -> str:
    """Write ``df`` as a new, complete snapshot folder below ``target``; return its path.

    Snapshot names sort by creation time. Spark's job commit writes
    ``_SUCCESS`` last, so a failed write never becomes the newest committed
    snapshot and older snapshots stay intact.
    """
    version = f"{target.rstrip('/')}/snapshot-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def committed_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Committed snapshot folders below ``target``, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("snapshot-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                found.append(p.toString())
    return sorted(found)


def read_snapshot(spark: SparkSession, target: str, version: str | None = None) -> DataFrame:
    """Read one snapshot, by default the newest committed one."""
    if version is None:
        versions = committed_snapshots(spark, target)
        if not versions:
            raise FileNotFoundError(f"no committed snapshot below {target}")
        version = versions[-1]
    return spark.read.parquet(version)


def write_corpus_lines(corpus: DataFrame, location: str) -> None:
    """Write '(' + doc_id + ',' + text + ')' lines, without quoting or escaping."""
    line = F.concat(F.lit("("), F.col("doc_id"), F.lit(","), F.col("text"), F.lit(")"))
    corpus.select(line.alias("value")).write.option("lineSep", "\n").text(location)


def read_corpus_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a corpus dump back as ``line`` rows, splitting at newlines only."""
    return spark.read.option("lineSep", "\n").text(location).select(F.col("value").alias("line"))
