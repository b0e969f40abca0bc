"""Run one job from the command line and write its result.

    python -m presswork JOB TABLES_DIR OUTPUT [--format parquet]
    spark-submit --py-files presswork.zip presswork/__main__.py JOB TABLES_DIR OUTPUT

``JOB`` is a job name (``python -m presswork --list`` prints them),
``TABLES_DIR`` the folder holding the tables and ``OUTPUT`` a new folder for
the result. Master and cluster settings come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from presswork.plans import analysis, crawl, store, topic, vectors
from presswork.streaming import feed
from presswork.streaming import jobs as streams

JOBS = {
    "read_pages": crawl.read_pages_job,
    "latest_page_per_url": crawl.latest_page_per_url,
    "fetch_failures": crawl.fetch_failures,
    "url_category": crawl.url_category_job,
    "index_links": crawl.index_links,
    "headline_links": crawl.headline_links,
    "filter_domains": crawl.filter_domains,
    "distinct_links": crawl.distinct_links,
    "walk_archive": crawl.walk_archive,
    "archive_reachability": crawl.archive_reachability,
    "crawl_frontier": crawl.crawl_frontier,
    "repeated_listing_links": crawl.repeated_listing_links,
    "stale_listings": crawl.stale_listings,
    "meta_fields": crawl.meta_fields,
    "paragraph_texts": crawl.paragraph_texts,
    "extract_articles": crawl.extract_articles,
    "extraction_failures": crawl.extraction_failures,
    "article_version_history": crawl.article_version_history,
    "crawl_archive_to_store": crawl.crawl_archive_to_store,
    "crawl_archive_to_topic": crawl.crawl_archive_to_topic,
    "incremental_crawl_append": crawl.incremental_crawl_append,
    "read_articles": store.read_articles,
    "filter_category": store.filter_category,
    "tag_source": store.tag_source,
    "validate_articles": store.validate_articles,
    "rejected_article_counts": store.rejected_article_counts,
    "category_article_counts": store.category_article_counts,
    "articles_per_publication_day": store.articles_per_publication_day,
    "dedupe_store_by_link": store.dedupe_store_by_link,
    "encode_messages": store.encode_messages,
    "write_articles": store.write_articles,
    "publish_articles": store.publish_articles,
    "write_corpus_text": store.write_corpus_text,
    "merge_articles_by_link": store.merge_articles_by_link,
    "copy_article_collection": store.copy_article_collection,
    "join_paragraphs": analysis.join_paragraphs,
    "normalize_text": analysis.normalize_text,
    "to_corpus": analysis.to_corpus,
    "tokenize": analysis.tokenize,
    "remove_stop_words": analysis.remove_stop_words,
    "hashed_tf": analysis.hashed_tf,
    "document_frequency": analysis.document_frequency,
    "tf_idf": analysis.tf_idf,
    "normalize_vectors": analysis.normalize_vectors,
    "document_features": analysis.document_features,
    "assign_clusters": analysis.assign_clusters,
    "cluster_sizes_given_centers": analysis.cluster_sizes_given_centers,
    "cluster_top_terms": analysis.cluster_top_terms,
    "cluster_model_agreement": analysis.cluster_model_agreement,
    "train_cluster_model_job": analysis.train_cluster_model_job,
    "cluster_category_sizes": analysis.cluster_category_sizes,
    "fit_kmeans": analysis.fit_kmeans,
    "choose_topic_count": analysis.choose_topic_count,
    "load_model": analysis.load_model,
    "category_topic_sizes": analysis.category_topic_sizes,
    "corpus_vocabulary": analysis.corpus_vocabulary,
    "top_terms_per_category": analysis.top_terms_per_category,
    "trending_terms": analysis.trending_terms,
    "approx_distinct_terms_per_category": analysis.approx_distinct_terms_per_category,
    "document_length_quantiles": analysis.document_length_quantiles,
    "decode_messages": topic.decode_messages,
    "quarantine_messages": topic.quarantine_messages,
    "most_updated_links": topic.most_updated_links,
    "read_messages": streams.read_messages,
    "archive_raw_messages": streams.archive_raw_messages,
    "stream_quarantine_messages": streams.stream_quarantine_messages,
    "publish_articles_stream": streams.publish_articles_stream,
    "stream_dedupe_messages": streams.stream_dedupe_messages,
    "topic_to_store_ingest": streams.topic_to_store_ingest,
    "stream_category_counts": streams.stream_category_counts,
    "score_topic_stream": streams.score_topic_stream,
    "score_topic_stream_with_centers": streams.score_topic_stream_with_centers,
    "stream_topic_counts": streams.stream_topic_counts,
    "stream_pages_to_topic": streams.stream_pages_to_topic,
    "live_article_feed": feed.live_article_feed,
    "stream_console_preview": streams.stream_console_preview,
    "similar_words": vectors.similar_words,
    "approx_similar_words": vectors.approx_similar_words,
    "embed_texts": vectors.embed_texts,
    "embed_corpus_documents": vectors.embed_corpus_documents,
    "train_word_vectors_job": vectors.train_word_vectors_job,
    "synonym_report": vectors.synonym_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="presswork", description="Run one news-archive job and write its result.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"presswork-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
