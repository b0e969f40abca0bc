"""Text cleaning, tokens, hashed TF-IDF and record checks on hand-made articles."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from presswork.functions.dates import publication_day
from presswork.functions.text import host_allowed, join_paragraphs, normalize_text, url_category
from presswork.operators import articles, corpus, features
from presswork.schemas import STORED_ARTICLE_SCHEMA

STOP = ["the", "and", "then", "a", "of"]


def _article(i, category, author, paragraphs):
    return (str(i), f"http://www.news.example/{category}/{i}.html", category, f"Title {i}", author, "July 1, 2015", paragraphs)


# Made-up stored articles, with an empty, a null and a mixed-case row.
ROWS = [
    _article(1, "asia", "By A. WRITER", ["Advertisement", "Trade rose, then fell.", "The bank\nwaits!"]),
    _article(2, "asia", "By B. WRITER", ["Bank trade: trade?"]),
    _article(3, "asia", "By A. WRITER", []),
    _article(4, "asia", "", ["The. And!"]),
    _article(5, "Asia", "By B. WRITER", ["a", None, "b"]),
    _article(6, "europe", None, None),
]


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame(ROWS, STORED_ARTICLE_SCHEMA)


def test_join_and_normalize(store):
    rows = {r["_id"]: r for r in store.select("_id", join_paragraphs(F.col("article")).alias("j"), normalize_text(join_paragraphs(F.col("article"))).alias("t")).collect()}
    assert rows["5"].j == "ab"
    assert rows["6"].j == ""
    assert rows["1"].t == "advertisementtrade rose  then fell the bank waits "
    assert rows["2"].t == "bank trade: trade "
    assert rows["4"].t == "the  and "


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([("1", "A  b "), ("2", " a"), ("3", ""), ("4", "  "), ("5", "x y\tz")], "doc_id string, text string")
    got = {r.doc_id: r.tokens for r in corpus.tokenize(df).collect()}
    assert got == {"1": ["a", "", "b"], "2": ["", "a"], "3": [""], "4": [], "5": ["x y", "z"]}
    dropped = {r.doc_id: r.tokens for r in corpus.tokenize(df, drop_empty=True).collect()}
    assert dropped["1"] == ["a", "b"] and dropped["3"] == []


def test_stop_words_ignore_case_and_keep_punctuation(spark):
    df = spark.createDataFrame([("1", ["The", "the:", "", "bank", "THEN", "bank"])], "doc_id string, tokens array<string>")
    assert corpus.remove_stop_words(df, STOP).first().terms == ["the:", "", "bank", "bank"]


GOLDEN = {
    ("1", 0): (1, 0.916291, 0.482103),
    ("1", 2): (2, 1.021651, 0.537538),
    ("1", 6): (1, 0.916291, 0.482103),
    ("1", 12): (1, 0.223144, 0.117406),
    ("1", 15): (1, 0.916291, 0.482103),
    ("2", 2): (1, 0.510826, 0.366740),
    ("2", 8): (1, 0.916291, 0.657838),
    ("2", 19): (1, 0.916291, 0.657838),
    ("3", 12): (1, 0.223144, 1.0),
    ("4", 12): (1, 0.223144, 1.0),
}


def test_golden_feature_chain(spark, store):
    docs = store.where(F.col("category") == "asia").select(F.col("_id").alias("doc_id"), "article")
    stop = [w for w in ["the", "and", "then"]]
    model = features.fit_features(docs, stop)
    long = features.long_form(
        model.transform(docs), "doc_id", {"tf": "raw_features", "tfidf": "tfidf", "weight": "features"}
    ).collect()
    got = {(r.doc_id, r.bucket): (r.tf, round(r.tfidf, 6), round(r.weight, 6)) for r in long}
    assert got == GOLDEN
    df = {r.bucket: (r.df, r.n_docs) for r in features.document_frequency(model).collect()}
    assert len(df) == 20 and df[12] == (3, 4) and df[1] == (0, 4)
    dense = features.dense_features(model.transform(docs)).collect()
    for r in dense:
        assert math.isclose(sum(x * x for x in r.features), 1.0, rel_tol=1e-9)


def test_hashed_buckets_of_examples(spark):
    df = spark.createDataFrame([("d", ["", "bank", "trade", "trade:", "rose", "fell", "waits"])], "doc_id string, terms array<string>")
    from pyspark.ml.feature import HashingTF

    hashed = HashingTF(inputCol="terms", outputCol="raw_features", numFeatures=20).transform(df)
    tf = hashed.select(vector_to_array("raw_features").alias("v")).first().v
    assert {b: int(c) for b, c in enumerate(tf) if c} == {12: 1, 2: 2, 19: 1, 8: 1, 6: 1, 0: 1}


def test_validate_names_missing_fields(store):
    got = {r["_id"]: (r.valid, r.missing) for r in articles.validate_articles(store).collect()}
    assert got["1"] == (True, [])
    assert got["3"] == (False, ["article"])
    assert got["4"] == (False, ["author"])
    assert got["5"] == (True, [])
    assert got["6"] == (False, ["author", "article"])
    counts = {r.field: r.n_missing for r in articles.rejected_article_counts(store).collect()}
    assert counts == {"link": 0, "category": 0, "title": 0, "author": 2, "date": 0, "article": 2, "any": 3}


def test_filter_category_is_exact(store):
    assert sorted(r["_id"] for r in articles.filter_category(store, "asia").collect()) == ["1", "2", "3", "4"]


URLS = [
    ("http://h/a/b/c.html", "b"),
    ("http://h/en/853/", "853"),
    ("http://h/x.html", "h"),
    ("http://h/a/b?r=/p/q", "p"),
    ("http://h", ""),
    ("x", None),
]


def test_url_category(spark):
    df = spark.createDataFrame([(u,) for u, _ in URLS], "url string")
    got = [r.c for r in df.select(url_category(F.col("url")).alias("c")).collect()]
    assert got == [c for _, c in URLS]


def test_host_filter(spark):
    cases = [
        ("http://WWW.DailyLedger.example/x", True),
        ("http://dailyledger.example", True),
        ("http://dailyledger-mirror.example/x", False),
        ("http://ads.trackerhub.example/slot", False),
        ("http://x.dailyledger.example:8080/p", True),
        ("https://sub.dailyledger.example?q=1", True),
        ("dailyledger.example/x", False),
        ("http:///x", False),
        ("http://www.dailyledger.example/a b", False),
        ("http://evildailyledger.example/", False),
    ]
    df = spark.createDataFrame([(u,) for u, _ in cases], "url string")
    got = [r.ok for r in df.select(host_allowed(F.col("url"), "dailyledger.example").alias("ok")).collect()]
    assert got == [ok for _, ok in cases]


def test_publication_day(spark):
    cases = [
        ("June 30, 2015", "2015-06-30"),
        ("june 30, 2015", None),
        ("Oct 18, 2015", "2015-10-18"),
        ("Sept 1, 2015", None),
        ("2015-02-28", "2015-02-28"),
        ("2015-02-30", None),
        ("February 30, 2015", None),
        (" May 5, 2016", None),
        ("May 5, 2016", "2016-05-05"),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(d,) for d, _ in cases], "d string")
    got = [None if r.day is None else r.day.isoformat() for r in df.select(publication_day(F.col("d")).alias("day")).collect()]
    assert got == [d for _, d in cases]


def test_corpus_vocabulary_counts(spark):
    df = spark.createDataFrame([("1", ["a", "b", "a"]), ("2", ["a"]), ("3", [])], "doc_id string, tokens array<string>")
    got = {r.word: (r.n_occurrences, r.n_docs) for r in corpus.corpus_vocabulary(df).collect()}
    assert got == {"a": (3, 2), "b": (1, 1)}


def test_top_terms_tie_break(spark):
    counts = spark.createDataFrame(
        [("c", "b", 2), ("c", "a", 2), ("c", "z", 5), ("c", "y", 1), ("d", "q", 1)], "g string, term string, n long"
    )
    got = [(r.g, r.rank, r.term) for r in corpus.top_terms(counts, "g", 3).orderBy("g", "rank").collect()]
    assert got == [("c", 1, "z"), ("c", 2, "a"), ("c", 3, "b"), ("d", 1, "q")]
