"""Laws of the learned and approximate jobs, checked on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from presswork.functions.text import corpus_text
from presswork.operators import corpus
from presswork.plans import analysis
from presswork.sources.tables import read_stop_words, read_store, stop_word_list
from presswork.streaming import jobs


@pytest.fixture(scope="module")
def n_asia(spark, sf001):
    return read_store(spark, sf001, "asia").count()


def test_cluster_and_topic_sizes(spark, sf001, n_asia):
    sizes = analysis.cluster_category_sizes(spark, sf001).collect()
    assert 0 < len(sizes) <= 10 and all(r.n_docs > 0 for r in sizes)
    assert sum(r.n_docs for r in sizes) == n_asia
    topics = analysis.category_topic_sizes(spark, sf001).collect()
    assert sum(r.n_docs for r in topics) == read_store(spark, sf001).count()


def test_approximations_within_bounds(spark, sf001):
    store = read_store(spark, sf001)
    docs = store.select("category", corpus_text(F.col("article")).alias("text"))
    terms = corpus.remove_stop_words(corpus.tokenize(docs), stop_word_list(read_stop_words(spark, sf001)))
    exact = defaultdict(set)
    for r in terms.select("category", "terms").collect():
        exact[r.category] |= {t for t in r.terms if t != ""}
    for r in analysis.approx_distinct_terms_per_category(spark, sf001).collect():
        n = len(exact[r.category])
        assert (r.n_terms == 0) if n == 0 else abs(r.n_terms - n) <= 0.05 * n
    lengths = defaultdict(list)
    for r in corpus.tokenize(docs, drop_empty=True).select("category", F.size("tokens").alias("n")).collect():
        lengths[r.category].append(r.n)
    for r in analysis.document_length_quantiles(spark, sf001).collect():
        v = lengths[r.category]
        assert r.n_docs == len(v)
        for q, length in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert length in v
            assert sum(1 for x in v if x < length) <= (q + 0.01) * len(v)
            assert sum(1 for x in v if x <= length) >= (q - 0.01) * len(v)


def test_console_preview_shows_first_rows_of_each_batch(spark, sf001, workdir):
    shown = jobs.stream_console_preview(spark, sf001, target=workdir + "/preview").collect()
    offsets = sorted(r.msg_offset for r in shown)
    assert 0 < len(offsets) <= 10
    all_offsets = sorted(r.msg_offset for r in spark.read.parquet(f"{sf001}/news_topic.parquet").select("msg_offset").collect())
    assert offsets == all_offsets[: len(offsets)]
