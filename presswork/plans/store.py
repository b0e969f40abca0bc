"""Jobs over the stored article collection.

Each job takes the Spark session and the folder holding the tables, reads
what it needs with declared schemas, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.config import DEFAULT_CATEGORY, DEFAULT_SPIDER, new_work_dir, table_path
from presswork.operators import articles as ops
from presswork.operators.corpus import to_corpus
from presswork.operators.messages import encode_messages as encode_records
from presswork.operators.messages import good_updates, latest_update_per_link
from presswork.plans.topic import TOPIC_TO_STORE_INGEST_SQL
from presswork.schemas import ARTICLE_FIELDS
from presswork.sources import articles as store_io
from presswork.sources import messages as msg_io
from presswork.sources.collections import Collection, copy_collection
from presswork.sources.tables import read_message_log, read_store


def read_articles(
    spark: SparkSession,
    tables_dir: str,
    category: str | None = DEFAULT_CATEGORY,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Scan the collection (or the one at ``location``) with its declared schema, keeping one category at the source."""
    return store_io.read_articles(spark, location or table_path(tables_dir, "article_store"), category, fmt, options)


def filter_category(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Stored articles of one category, matched exactly."""
    return ops.filter_category(read_store(spark, tables_dir), category).select("_id", "link", "category")


def tag_source(spark: SparkSession, tables_dir: str, spider: str = DEFAULT_SPIDER) -> DataFrame:
    """Stored articles with the producer's name added."""
    return ops.tag_source(read_store(spark, tables_dir), spider)


def validate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored article is valid, and the names of its missing fields."""
    return ops.validate_articles(read_store(spark, tables_dir)).select("_id", "valid", "missing")


def rejected_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles missing each required field, and missing any."""
    return ops.rejected_article_counts(read_store(spark, tables_dir))


def category_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles and distinct links per category, compared byte for byte."""
    return ops.category_article_counts(read_store(spark, tables_dir))


def articles_per_publication_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles and distinct links per publication day read from the date text."""
    return ops.articles_per_publication_day(read_store(spark, tables_dir))


def dedupe_store_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored version of every link, with how many copies the link has."""
    return ops.dedupe_store_by_link(read_store(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str, spider: str = DEFAULT_SPIDER) -> DataFrame:
    """Every stored article as a keyless JSON message, shown with its id."""
    return encode_records(read_store(spark, tables_dir), spider, keep=("_id",))


def write_articles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the collection's rows to an article table partitioned by category.

    ``target`` defaults to a fresh table in the session's work folder; the
    result is the target read back.
    """
    target = target or new_work_dir(spark, "articles")
    store_io.append_articles(read_store(spark, tables_dir), target)
    return store_io.read_article_table(spark, target)


def publish_articles(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "text",
    location: str | None = None,
    options: dict[str, str] | None = None,
    spider: str = DEFAULT_SPIDER,
) -> DataFrame:
    """Send one keyless JSON message per stored row to a topic or a text folder.

    With the text sink the messages are read back, otherwise they are returned as sent, each shown with the
    ``_id`` of its row; the id travels beside the message, like a header, and
    is not part of the value.
    """
    location = location or new_work_dir(spark, "published")
    messages = encode_records(read_store(spark, tables_dir), spider, keep=("_id",))
    msg_io.publish(messages, fmt, location, options, id_col="_id")
    return msg_io.read_published(spark, location, id_col="_id") if fmt == "text" else messages


def copy_article_collection(
    spark: SparkSession, tables_dir: str, source: Collection | None = None, target: Collection | None = None
) -> DataFrame:
    """Copy the article collection into a document format, or back, and fail unless the copy is complete.

    By default the stored articles go to new files of JSON documents.
    """
    source = source or Collection(table_path(tables_dir, "article_store"), "parquet")
    target = target or Collection(new_work_dir(spark, "collection"), "json", name="articles")
    return copy_collection(spark, source, target)


def write_corpus_text(
    spark: SparkSession, tables_dir: str, location: str | None = None, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Dump one category's corpus as '(id,text)' lines and read them back."""
    location = location or new_work_dir(spark, "corpus-text")
    corpus = to_corpus(read_store(spark, tables_dir, category))
    store_io.write_corpus_lines(corpus, location)
    return store_io.read_corpus_lines(spark, location)


def merge_articles_by_link(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the log's valid articles into the de-duplicated collection, by link.

    The merged table is written as a new snapshot; a failed run leaves the
    previous snapshot as the current one.
    """
    store = ops.dedupe_store_by_link(read_store(spark, tables_dir))
    updates = latest_update_per_link(good_updates(read_message_log(spark, tables_dir)))
    merged = merge_by_link(store, updates)
    target = target or new_work_dir(spark, "merged-articles")
    version = store_io.write_snapshot(merged, target)
    return store_io.read_snapshot(spark, target, version)


def merge_by_link(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Full outer join on link: an update replaces the stored fields, else the store row stays."""
    s = store.select("link", "_id", *[F.col(c).alias(f"s_{c}") for c in ARTICLE_FIELDS if c != "link"])
    u = updates.select("link", "msg_offset", *[F.col(c).alias(f"u_{c}") for c in ARTICLE_FIELDS if c != "link"])
    joined = s.join(u, "link", "full_outer")
    won = F.col("msg_offset").isNotNull()
    fields = [F.when(won, F.col(f"u_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in ARTICLE_FIELDS if c != "link"]
    return joined.select(
        "link",
        *fields,
        "_id",
        "msg_offset",
        F.when(won, F.lit("topic")).otherwise(F.lit("store")).alias("source"),
    )



# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state directly.

FILTER_CATEGORY_SQL = "SELECT _id, link, category FROM article_store WHERE category = 'asia'"

READ_ARTICLES_SQL = (
    "SELECT _id, link, category, title, author, date, article FROM article_store WHERE category = 'asia'"
)

WRITE_ARTICLES_SQL = "SELECT _id, link, category, title, author, date, article FROM article_store"

TAG_SOURCE_SQL = (
    "SELECT _id, link, category, title, author, date, article, 'ledgerbot' AS spider FROM article_store"
)

_MISSING_FIELDS_SQL = """
SELECT _id, list_filter([
    CASE WHEN link IS NULL OR link = '' THEN 'link' END,
    CASE WHEN category IS NULL OR category = '' THEN 'category' END,
    CASE WHEN title IS NULL OR title = '' THEN 'title' END,
    CASE WHEN author IS NULL OR author = '' THEN 'author' END,
    CASE WHEN date IS NULL OR date = '' THEN 'date' END,
    CASE WHEN article IS NULL OR len(article) = 0 THEN 'article' END
  ], lambda x: x IS NOT NULL) AS missing
FROM article_store
"""

VALIDATE_ARTICLES_SQL = f"SELECT _id, len(missing) = 0 AS valid, missing FROM ({_MISSING_FIELDS_SQL})"

REJECTED_ARTICLE_COUNTS_SQL = f"""
WITH m AS ({_MISSING_FIELDS_SQL})
SELECT f.field, (SELECT count(*) FROM m WHERE CASE WHEN f.field = 'any' THEN len(missing) > 0
                                               ELSE list_contains(missing, f.field) END) AS n_missing
FROM (VALUES ('link'), ('category'), ('title'), ('author'), ('date'), ('article'), ('any')) AS f(field)
"""

CATEGORY_ARTICLE_COUNTS_SQL = """
SELECT category, count(*) AS n_rows, count(DISTINCT link) AS n_links FROM article_store GROUP BY category
"""

PUBLICATION_DAYS_SQL = """SELECT _id, link, CASE
    WHEN regexp_full_match(date, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
      THEN CAST(try_strptime(date, '%B %d, %Y') AS DATE)
    WHEN regexp_full_match(date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
      THEN CAST(try_strptime(date, '%b %d, %Y') AS DATE)
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
  END AS day
  FROM article_store"""

ARTICLES_PER_PUBLICATION_DAY_SQL = f"""
SELECT day, count(*) AS n_rows, count(DISTINCT link) AS n_links FROM ({PUBLICATION_DAYS_SQL})
GROUP BY day
"""

DEDUPE_STORE_BY_LINK_SQL = """
SELECT _id, link, category, title, author, date, article, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY link) AS n_copies,
         row_number() OVER (PARTITION BY link ORDER BY _id DESC) AS rn
  FROM article_store)
WHERE rn = 1
"""

MERGE_ARTICLES_BY_LINK_SQL = f"""
WITH store AS ({DEDUPE_STORE_BY_LINK_SQL}),
upd AS (SELECT * FROM ({TOPIC_TO_STORE_INGEST_SQL}))
SELECT coalesce(u.link, s.link) AS link,
       CASE WHEN u.link IS NOT NULL THEN u.category ELSE s.category END AS category,
       CASE WHEN u.link IS NOT NULL THEN u.title ELSE s.title END AS title,
       CASE WHEN u.link IS NOT NULL THEN u.author ELSE s.author END AS author,
       CASE WHEN u.link IS NOT NULL THEN u.date ELSE s.date END AS date,
       CASE WHEN u.link IS NOT NULL THEN u.article ELSE s.article END AS article,
       s._id, u.msg_offset,
       CASE WHEN u.link IS NOT NULL THEN 'topic' ELSE 'store' END AS source
FROM store s FULL OUTER JOIN upd u ON s.link = u.link
"""
