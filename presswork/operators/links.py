"""Following archive links through stored pages.

The archive is a link graph: year indexes link to month listings, listings
link to articles. Walking it is a series of semi joins between the frontier
of URLs and the links of each URL's latest successful fetch. Pages are parsed
once, where they are read; their bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.config import DEFAULT_ALLOWED_DOMAIN, DEFAULT_BASE_URL, DEFAULT_SEED_PATTERN, checkpoint, new_work_dir
from presswork.functions.dates import publication_day, utc_day
from presswork.functions.text import host_allowed
from presswork.operators.extract import ALL_FIELDS, LINK_FIELDS, headline_links, index_links, latest_parsed


def filter_domains(links: DataFrame, domain: str = DEFAULT_ALLOWED_DOMAIN) -> DataFrame:
    """Keep links whose host is ``domain`` or a subdomain; rows stay unchanged."""
    return links.where(host_allowed(F.col("url"), domain))


def distinct_links(allowed: DataFrame) -> DataFrame:
    """One row per URL (byte for byte) with how often it was listed."""
    return allowed.groupBy("url").agg(F.count(F.lit(1)).alias("n_mentions"))


def all_links(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Index links (kind 'index') and headline links (kind 'headline') of parsed pages.

    Both kinds come out of one pass over the parsed pages (one ``explode`` of
    a combined array), so each page is parsed once.
    """

    def entries(field: str, kind: str, prefix: str | None) -> F.Column:
        return F.transform(
            F.col(f"p.{field}"),
            lambda href, pos: F.struct(
                F.lit(kind).alias("kind"),
                pos.cast("int").alias("pos"),
                (F.concat(F.lit(prefix), href) if prefix is not None else href).alias("url"),
            ),
        )

    both = F.concat(entries("index_hrefs", "index", base_url), entries("headline_hrefs", "headline", None))
    return parsed.select("page_id", F.explode(both).alias("e")).select("page_id", "e.kind", "e.pos", "e.url")


def seed_urls(
    pages: DataFrame, seeds: list[str] | DataFrame | None = None, pattern: str = DEFAULT_SEED_PATTERN
) -> DataFrame:
    """Seed URLs: the given list or ``url`` DataFrame, or every fetched URL matching ``pattern``."""
    if isinstance(seeds, DataFrame):
        return seeds.select("url").distinct()
    if seeds is not None:
        spark = pages.sparkSession
        return spark.createDataFrame([(s,) for s in seeds], "url string").distinct()
    return pages.select("url").where(F.col("url").rlike(pattern)).distinct()


def year_index_seeds(
    spark,
    first_year: int,
    last_year: int,
    base_url: str = DEFAULT_BASE_URL,
    template: str = "%s/years/%d/index.html",
) -> DataFrame:
    """Seed URLs for a range of archive years, ``first_year`` to ``last_year`` inclusive."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(F.format_string(template, F.lit(base_url), F.col("year")).alias("url"))


class ArchiveGraph:
    """The latest successful fetch of every URL, parsed once and shared by the walks below.

    The parsed pages are written to the session's work folder as Parquet, so
    each hop reads only the link columns that it follows. ``fields`` names
    what is kept of a page: all that extraction needs, or only its links.
    """

    def __init__(
        self,
        pages: DataFrame,
        base_url: str = DEFAULT_BASE_URL,
        domain: str = DEFAULT_ALLOWED_DOMAIN,
        fields: tuple[str, ...] = ALL_FIELDS,
    ):
        self.base_url = base_url
        self.domain = domain
        spark = pages.sparkSession
        folder = new_work_dir(spark, "archive-graph")
        latest = latest_parsed(pages, fields)
        latest.write.parquet(folder)
        self.latest = spark.read.schema(latest.schema).parquet(folder)

    def parsed(self, urls: DataFrame) -> DataFrame:
        """``(url, fetched_at, page_id, p)`` of those ``urls`` that have a page."""
        return self.latest.join(urls.select("url"), "url", "left_semi")

    def hop(self, urls: DataFrame, kind: str) -> DataFrame:
        """Distinct allowed URLs linked from the pages of ``urls``."""
        parsed = self.parsed(urls)
        links = index_links(parsed, self.base_url) if kind == "index" else headline_links(parsed)
        return filter_domains(links, self.domain).select("url").distinct()

    def with_has_page(self, reached: DataFrame) -> DataFrame:
        present = self.latest.select("url", F.lit(True).alias("has_page"))
        return reached.join(present, "url", "left").withColumn(
            "has_page", F.coalesce(F.col("has_page"), F.lit(False))
        )


def walk_archive(
    pages: DataFrame,
    seeds: list[str] | None = None,
    seed_pattern: str = DEFAULT_SEED_PATTERN,
    base_url: str = DEFAULT_BASE_URL,
    domain: str = DEFAULT_ALLOWED_DOMAIN,
    graph: ArchiveGraph | None = None,
) -> DataFrame:
    """Two hops from the seed indexes: listings (hop 1), then articles (hop 2).

    Both hops apply the domain filter and visit each URL once. Returns
    ``(url, hop, has_page)``, with the smaller hop for a URL reached twice.
    """
    graph = graph or ArchiveGraph(pages, base_url, domain, LINK_FIELDS)
    # The listing frontier feeds both the result and the second hop.
    hop1 = checkpoint(graph.hop(seed_urls(pages, seeds, seed_pattern), "index"))
    hop2 = graph.hop(hop1, "headline")
    reached = (
        hop1.withColumn("hop", F.lit(1))
        .unionByName(hop2.withColumn("hop", F.lit(2)))
        .groupBy("url")
        .agg(F.min("hop").alias("hop"))
    )
    return graph.with_has_page(reached).select("url", "hop", "has_page")


def archive_reachability(
    pages: DataFrame,
    seeds: list[str] | None = None,
    seed_pattern: str = DEFAULT_SEED_PATTERN,
    base_url: str = DEFAULT_BASE_URL,
    domain: str = DEFAULT_ALLOWED_DOMAIN,
) -> DataFrame:
    """Breadth-first search over index and headline links, to any depth.

    Each round follows the links of the URLs first reached in the previous
    round and keeps the allowed ones not reached before. Rounds stop when one
    adds nothing. Every level is appended to one table in the work folder, so
    a lost executor recomputes only the current round.
    """
    graph = ArchiveGraph(pages, base_url, domain, LINK_FIELDS)
    spark = pages.sparkSession
    folder = new_work_dir(spark, "reached")
    frontier, depth = seed_urls(pages, seeds, seed_pattern), 0
    while True:
        frontier.write.parquet(f"{folder}/depth={depth}")
        reached = spark.read.schema("url string, depth int").parquet(folder)
        frontier = reached.where(F.col("depth") == depth)
        if frontier.isEmpty():
            return graph.with_has_page(reached).select("url", "depth", "has_page")
        links = filter_domains(all_links(graph.parsed(frontier), base_url), domain).select("url").distinct()
        frontier = links.join(reached.select("url"), "url", "left_anti")
        depth += 1


def crawl_frontier(walk: DataFrame, pages: DataFrame) -> DataFrame:
    """Reached URLs without a successful fetch, with the status of their latest fetch."""
    last = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "http_status")).alias("k"))
    return (
        walk.where(~F.col("has_page"))
        .join(last, "url", "left")
        .select("url", "hop", F.col("k.http_status").alias("last_status"))
    )


def repeated_listing_links(pages: DataFrame, domain: str = DEFAULT_ALLOWED_DOMAIN) -> DataFrame:
    """Article links listed two or more times across current listings.

    Links come from each URL's latest successful fetch only, so a refetched
    listing does not count twice.
    """
    links = filter_domains(headline_links(latest_parsed(pages, LINK_FIELDS)), domain)
    per_page = links.groupBy("url", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_page.groupBy("url")
        .agg(F.sum("n").alias("n_listed"), F.count(F.lit(1)).alias("n_pages"))
        .where(F.col("n_listed") >= 2)
    )


def stale_listings(
    pages: DataFrame,
    seeds: list[str] | None = None,
    seed_pattern: str = DEFAULT_SEED_PATTERN,
    base_url: str = DEFAULT_BASE_URL,
    domain: str = DEFAULT_ALLOWED_DOMAIN,
) -> DataFrame:
    """Month listings fetched on an earlier UTC day than their newest article came out.

    ``newest_day`` is the latest publication day on the linked articles' own
    pages; articles without a page or a readable date do not count.
    """
    graph = ArchiveGraph(pages, base_url, domain, (*LINK_FIELDS, "date"))
    listings = graph.parsed(graph.hop(seed_urls(pages, seeds, seed_pattern), "index"))
    linked = filter_domains(headline_links(listings), domain).distinct().select("page_id", "url")
    days = graph.latest.select("url", publication_day(F.col("p.date")).alias("day")).where("day is not null")
    newest = linked.join(days, "url").groupBy("page_id").agg(F.max("day").alias("newest_day"))
    dated = listings.select("page_id", "url", "fetched_at").join(newest, "page_id")
    return dated.where(utc_day(F.col("fetched_at")) < F.col("newest_day")).select("url", "fetched_at", "newest_day")
