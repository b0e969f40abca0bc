"""Copies of the article collection between stores, proven complete."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.schemas import STORED_ARTICLE_SCHEMA
from presswork.sources.articles import append_articles, read_article_table
from presswork.sources.tables import path_exists, read_table

# Hexadecimal digits of a row's digest that fit a 64-bit number, and how many such parts it has.
_DIGITS, _PARTS = 15, 4


@dataclass
class Collection:
    """Where articles are kept.

    ``fmt`` is ``table`` for the category-partitioned article table, a file
    format such as ``json`` (one document per line) or ``parquet``, or
    ``mongodb``. ``location`` is the folder, or the database's connection
    string; ``name`` is the collection in it. ``options`` are passed on to
    Spark's reader and writer.
    """

    location: str
    fmt: str = "json"
    name: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.location.rstrip('/')}/{self.name}" if self.name else self.location

    def _database_options(self) -> dict[str, str]:
        return {"connection.uri": self.location, **({"collection": self.name} if self.name else {}), **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """All articles with the declared schema; a field that a document lacks is null."""
        if self.fmt == "table":
            return read_article_table(spark, self.path)
        if self.fmt == "mongodb":
            return spark.read.format(self.fmt).schema(STORED_ARTICLE_SCHEMA).options(**self._database_options()).load()
        return read_table(spark, self.path, STORED_ARTICLE_SCHEMA, self.fmt, self.options)

    def fill(self, articles: DataFrame) -> None:
        """Write all ``articles``; the collection must not hold any yet."""
        spark = articles.sparkSession
        if self.fmt == "mongodb":
            if not self.read(spark).isEmpty():
                raise ValueError(f"the collection {self.name} is not empty")
            articles.write.format(self.fmt).mode("append").options(**self._database_options()).save()
        elif path_exists(spark, self.path):
            raise ValueError(f"{self.path} is there already")
        elif self.fmt == "table":
            append_articles(articles, self.path)
        else:
            articles.write.format(self.fmt).options(**self.options).save(self.path)


def table_fingerprint(rows: DataFrame) -> tuple[int, ...]:
    """The number of rows and the sums of their digests: equal for the same rows in any order and partitioning.

    Null, an empty text and an empty list differ. One aggregation, whatever the size.
    """
    digest = F.sha2(F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"}), 256)
    parts = [F.conv(F.substring("digest", 1 + i * _DIGITS, _DIGITS), 16, 10).cast("decimal(20,0)") for i in range(_PARTS)]
    sums = [F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,0)").alias(f"part_{i}") for i, part in enumerate(parts)]
    return tuple(map(int, rows.select(digest.alias("digest")).agg(F.count(F.lit(1)), *sums).first()))


def copy_collection(spark: SparkSession, source: Collection, target: Collection) -> DataFrame:
    """Copy all articles and return them as read back from ``target``.

    Raises ValueError if a row is missing there, repeated or changed.
    """
    target.fill(source.read(spark))
    check_copy(source.read(spark), target.read(spark))
    return target.read(spark)


def check_copy(original: DataFrame, copy: DataFrame) -> None:
    """Raise ValueError unless both hold the same rows, each as often."""
    expected, found = table_fingerprint(original), table_fingerprint(copy)
    if expected != found:
        raise ValueError(f"the copy differs from its source: {expected[0]} rows there, {found[0]} in the copy")
