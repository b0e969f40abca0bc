"""Readers for the archive's tables, each with its declared schema.

Tables live as one Parquet file (or folder) per table in a tables folder. The
``fmt`` and ``options`` parameters let the same readers scan other formats,
such as JSON dumps or a connector, without changing the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork import schemas
from presswork.config import table_path


def read_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Batch scan with a declared schema; nothing is inferred."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(location) if location else reader.load()


def read_file_stream(spark: SparkSession, fmt: str, location: str, schema, options: dict[str, str] | None = None) -> DataFrame:
    """Stream a landing folder with a declared schema; a file path streams just that file."""
    options = dict(options or {})
    folder, name = _split_file(spark, location)
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def _split_file(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``location`` is a single file, else ``(location, None)``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return location, None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fetches, failed ones and refetches included."""
    return read_table(spark, table_path(tables_dir, "site_pages"), schemas.PAGE_SCHEMA)


def read_pages_stream(spark: SparkSession, landing: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Newly landed fetched pages as a stream, with the same declared page schema.

    ``landing`` is a folder of page files, or one file inside such a folder.
    """
    return read_file_stream(spark, fmt, landing, schemas.PAGE_SCHEMA, options)


def read_store(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """The stored article collection, optionally one category (pushed to the scan)."""
    df = read_table(spark, table_path(tables_dir, "article_store"), schemas.STORED_ARTICLE_SCHEMA)
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    return df


def read_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log table: one row per message."""
    return read_table(spark, table_path(tables_dir, "news_topic"), schemas.MESSAGE_LOG_SCHEMA)


def read_centers(spark: SparkSession, tables_dir: str, name: str = "cluster_centers") -> DataFrame:
    """The saved cluster centres of the model ``name``."""
    return read_table(spark, table_path(tables_dir, name), schemas.CENTERS_SCHEMA)


def read_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved word vectors."""
    return read_table(spark, table_path(tables_dir, "word_vectors"), schemas.WORD_VECTORS_SCHEMA)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list."""
    return read_table(spark, table_path(tables_dir, "stop_words"), schemas.STOP_WORDS_SCHEMA)


def read_probe_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to look up neighbours for."""
    return read_table(spark, table_path(tables_dir, "probe_words"), schemas.PROBE_WORDS_SCHEMA)


def read_probe_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists to embed."""
    return read_table(spark, table_path(tables_dir, "probe_sentences"), schemas.PROBE_SENTENCES_SCHEMA)


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The whole stop list; Spark ML keeps it on the driver as a parameter of the model."""
    rows = stop_words.where(F.col("word").isNotNull()).select("word").distinct().collect()
    return sorted({r["word"] for r in rows})
