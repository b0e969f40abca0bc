"""Crawl jobs: walking the stored archive, extracting articles, storing and publishing them.

A crawl here is a Spark job over a table of already fetched pages: the link
walk is a chain of semi joins over the links of parsed pages, extraction takes
the records of the pages reached, and validated records are appended to a category-partitioned article table or
published as messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.config import (
    DEFAULT_ALLOWED_DOMAIN,
    DEFAULT_BASE_URL,
    DEFAULT_SEED_PATTERN,
    DEFAULT_SPIDER,
    checkpoint,
    new_work_dir,
)
from presswork.functions.text import url_category
from presswork.operators import extract, links, pages as page_ops
from presswork.operators.articles import split_valid
from presswork.operators.messages import encode_messages
from presswork.operators.versions import version_history
from presswork.schemas import ARTICLE_FIELDS
from presswork.sources import articles as store_io
from presswork.sources import messages as msg_io
from presswork.sources.tables import path_exists, read_pages, read_store


def _parsed_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.parse_pages(extract.successful_fetches(read_pages(spark, tables_dir)))


def read_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch, read with the declared page schema."""
    return read_pages(spark, tables_dir)


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful fetch of every fetched URL, with the URL's fetch count."""
    return page_ops.latest_page_per_url(read_pages(spark, tables_dir))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with failed fetches: how many, the latest status and whether a later fetch succeeded."""
    return page_ops.fetch_failures(read_pages(spark, tables_dir))


def url_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch with the category derived from its URL."""
    return read_pages(spark, tables_dir).select("page_id", "url", url_category(F.col("url")).alias("category"))


def index_links(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Month-listing links of every successful fetch's year-index block, base URL prepended."""
    return extract.index_links(_parsed_success(spark, tables_dir), base_url)


def headline_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links of every successful fetch's headlines list, as written."""
    return extract.headline_links(_parsed_success(spark, tables_dir))


def meta_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, byline and date from the first hdl, byl and dat meta tags of every successful fetch."""
    return extract.meta_fields(_parsed_success(spark, tables_dir))


def paragraph_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text nodes directly inside paragraphs of every successful fetch, in page order."""
    return extract.paragraph_texts(_parsed_success(spark, tables_dir))


def extract_articles(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """One article record per successful fetch that has all three meta tags."""
    return extract.extract_articles(_parsed_success(spark, tables_dir), strict)


def filter_domains(
    spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL, domain: str = DEFAULT_ALLOWED_DOMAIN
) -> DataFrame:
    """Index and headline links whose host is the archive domain or one of its subdomains."""
    return links.filter_domains(links.all_links(_parsed_success(spark, tables_dir), base_url), domain)


def distinct_links(
    spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL, domain: str = DEFAULT_ALLOWED_DOMAIN
) -> DataFrame:
    """Distinct allowed links with how often each was listed."""
    return links.distinct_links(filter_domains(spark, tables_dir, base_url, domain))


def walk_archive(
    spark: SparkSession,
    tables_dir: str,
    seeds: list[str] | None = None,
    seed_pattern: str = DEFAULT_SEED_PATTERN,
    base_url: str = DEFAULT_BASE_URL,
    domain: str = DEFAULT_ALLOWED_DOMAIN,
) -> DataFrame:
    """URLs reached from the seed indexes in two hops, with hop and whether a page is stored."""
    return links.walk_archive(read_pages(spark, tables_dir), seeds, seed_pattern, base_url, domain)


def archive_reachability(
    spark: SparkSession,
    tables_dir: str,
    seeds: list[str] | None = None,
    seed_pattern: str = DEFAULT_SEED_PATTERN,
    base_url: str = DEFAULT_BASE_URL,
    domain: str = DEFAULT_ALLOWED_DOMAIN,
) -> DataFrame:
    """Every URL reachable from the seed indexes at any depth, with its smallest hop count."""
    return links.archive_reachability(read_pages(spark, tables_dir), seeds, seed_pattern, base_url, domain)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached URLs without a successful fetch, with the status of their latest fetch: the next fetch list."""
    pages = read_pages(spark, tables_dir)
    return links.crawl_frontier(links.walk_archive(pages), pages)


def repeated_listing_links(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_ALLOWED_DOMAIN) -> DataFrame:
    """Article links listed two or more times across the current month listings."""
    return links.repeated_listing_links(read_pages(spark, tables_dir), domain)


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month listings fetched before their newest article came out: a refetch list."""
    return links.stale_listings(read_pages(spark, tables_dir))


def extraction_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached article pages whose meta tags are absent or empty."""
    pages = read_pages(spark, tables_dir)
    graph = links.ArchiveGraph(pages)
    walk = links.walk_archive(pages, graph=graph)
    reached = graph.parsed(walk.where(F.col("hop") == 2))
    return extract.extraction_failures(reached)


def article_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each fetched article with the time it was valid, so that silent edits can be traced."""
    fetched = extract.successful_fetches(read_pages(spark, tables_dir))
    parsed = extract.parse_pages(fetched, keep=("page_id", "url", "fetched_at"))
    return version_history(extract.extract_articles(parsed, keep=("fetched_at",)))


def crawled_records(pages: DataFrame, seeds: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(records, unreached)``: one record per reached article URL with all three tags.

    ``link`` is the reached URL; the page is its latest successful fetch.
    ``unreached`` lists reached URLs that have no stored page.
    """
    graph = links.ArchiveGraph(pages)
    walk = links.walk_archive(pages, seeds, graph=graph)
    articles = walk.where(F.col("hop") == 2)
    records = extract.extract_articles(graph.parsed(articles.where("has_page")))
    unreached = walk.where(~F.col("has_page")).select("url", "hop")
    return records.select(*ARTICLE_FIELDS), unreached


def crawl_archive_to_store(
    spark: SparkSession, tables_dir: str, target: str | None = None, seeds: list[str] | None = None
) -> DataFrame:
    """Walk, extract and validate; append valid records to an article table.

    Below ``target`` the job writes ``articles`` (partitioned by category),
    ``rejected`` (records with the names of their missing fields) and
    ``unfetched`` (reached URLs without a stored page). Returns the records
    this run stored, read back.
    """
    target = target or new_work_dir(spark, "crawl")
    records, unreached = crawled_records(read_pages(spark, tables_dir), seeds)
    records = checkpoint(records)
    accepted, rejected = split_valid(records)
    store_io.append_articles(accepted, f"{target}/articles")
    rejected.write.mode("append").parquet(f"{target}/rejected")
    unreached.write.mode("append").parquet(f"{target}/unfetched")
    return store_io.read_article_table(spark, f"{target}/articles").select(*ARTICLE_FIELDS)


def crawl_archive_to_topic(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "text",
    location: str | None = None,
    options: dict[str, str] | None = None,
    spider: str = DEFAULT_SPIDER,
) -> DataFrame:
    """Walk and extract, then publish every record (unvalidated) as a keyless JSON message."""
    location = location or new_work_dir(spark, "crawl-topic")
    records, _ = crawled_records(read_pages(spark, tables_dir))
    messages = encode_messages(records, spider, keep=("link",))
    msg_io.publish(messages, fmt, location, options, id_col="link")
    return msg_io.read_published(spark, location, id_col="link") if fmt == "text" else messages


def incremental_crawl_append(
    spark: SparkSession, tables_dir: str, target: str | None = None, existing: DataFrame | None = None
) -> DataFrame:
    """Append crawled, valid records whose link is not stored yet; return those records.

    ``existing`` is the article table to compare against (the stored
    collection by default); ``target`` is the table appended to, whose links
    count as stored too, so a second run appends nothing.
    """
    target = target or new_work_dir(spark, "crawl-incremental")
    existing = (existing if existing is not None else read_store(spark, tables_dir)).select("link")
    if path_exists(spark, target):
        existing = existing.union(store_io.read_article_table(spark, target).select("link"))
    records, _ = crawled_records(read_pages(spark, tables_dir))
    accepted, _ = split_valid(records)
    new = checkpoint(accepted.join(existing, "link", "left_anti"))
    store_io.append_articles(new, target)
    return new.select(*ARTICLE_FIELDS)


# Reference SQL (DuckDB, tables registered as views under their names).

READ_PAGES_SQL = "SELECT page_id, url, fetched_at, http_status, content_type, html FROM site_pages"

URL_CATEGORY_SQL = """
SELECT page_id, url, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS category
FROM site_pages
"""

LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, fetched_at, html, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url
                            ORDER BY (http_status = 200 AND html IS NOT NULL) DESC, fetched_at DESC, page_id DESC) AS rn
  FROM site_pages)
WHERE rn = 1 AND http_status = 200 AND html IS NOT NULL
"""

FETCH_FAILURES_SQL = """
WITH f AS (SELECT *, NOT (http_status = 200 AND html IS NOT NULL) AS failed FROM site_pages),
ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM f),
last_fail AS (SELECT url, fetched_at AS ft, page_id AS pid FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM f WHERE failed)
  WHERE rn = 1)
SELECT a.url, a.n_failed, r.http_status AS last_status,
       EXISTS (SELECT 1 FROM f s WHERE s.url = a.url AND NOT s.failed
               AND (s.fetched_at > lf.ft OR (s.fetched_at = lf.ft AND s.page_id > lf.pid))) AS recovered
FROM (SELECT url, count(*) FILTER (WHERE failed) AS n_failed FROM f GROUP BY url HAVING count(*) FILTER (WHERE failed) > 0) a
JOIN ranked r ON r.url = a.url AND r.rn = 1
JOIN last_fail lf ON lf.url = a.url
"""
