"""Text analysis and topic clustering jobs over the stored articles.

Documents are stored rows (``doc_id`` = ``_id``), one per row, duplicate links
included. Jobs that train or describe the cluster model take one category,
matched exactly at the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.config import (
    DEFAULT_CATEGORY,
    DEFAULT_K,
    DEFAULT_NUM_FEATURES,
    DEFAULT_SEED,
    work_root,
)
from presswork.functions.dates import publication_day
from presswork.functions.text import corpus_text
from presswork.operators import clustering, corpus, features
from presswork.operators.articles import dedupe_store_by_link
from presswork.operators.topic_counts import measure_fits
from presswork.plans.store import DEDUPE_STORE_BY_LINK_SQL, PUBLICATION_DAYS_SQL
from presswork.sources import models
from presswork.sources.tables import read_centers, read_stop_words, read_store, stop_word_list


def _documents(spark: SparkSession, tables_dir: str, category: str | None) -> DataFrame:
    """Stored rows as documents: ``doc_id`` plus the raw paragraph array."""
    return read_store(spark, tables_dir, category).select(
        F.col("_id").alias("doc_id"), "category", "article"
    )


def _stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return stop_word_list(read_stop_words(spark, tables_dir))


def join_paragraphs(spark: SparkSession, tables_dir: str, sep: str = "") -> DataFrame:
    """Each stored article's paragraphs joined in order (no separator by default); null or empty gives ''."""
    return corpus.joined_paragraphs(read_store(spark, tables_dir), sep)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored article's joined text, lower-cased, with . , ! ? and newlines turned into single spaces."""
    return corpus.normalized_text(read_store(spark, tables_dir))


def to_corpus(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """The stored articles (optionally one category) as a corpus of document id and cleaned text."""
    return corpus.to_corpus(read_store(spark, tables_dir, category))


def tokenize(spark: SparkSession, tables_dir: str, drop_empty: bool = False) -> DataFrame:
    """Every document's tokens: lower-cased text split at each whitespace character, inner empty tokens kept."""
    docs = corpus.to_corpus(read_store(spark, tables_dir))
    return corpus.tokenize(docs, drop_empty).select("doc_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens without the stop words of the stop-word table, ignoring case."""
    docs = corpus.tokenize(corpus.to_corpus(read_store(spark, tables_dir)))
    terms = corpus.remove_stop_words(docs, _stop_words(spark, tables_dir))
    return terms.select("doc_id", F.col("terms").alias("tokens"))


def hashed_tf(spark: SparkSession, tables_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Term counts per document and hash bucket, for every stored article; colliding terms add up."""
    docs = _documents(spark, tables_dir, None)
    counted = features.hashed_counts(docs, _stop_words(spark, tables_dir), num_features)
    return features.hashed_tf(counted)


def _fitted(spark, tables_dir, category, num_features):
    docs = _documents(spark, tables_dir, category)
    model = features.fit_features(docs, _stop_words(spark, tables_dir), num_features)
    return docs, model


def document_frequency(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Documents per hash bucket and its IDF over one category's corpus, for every bucket."""
    _, model = _fitted(spark, tables_dir, category, num_features)
    return features.document_frequency(model)


def tf_idf(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """One category's hashed term counts weighted by inverse document frequency over that category."""
    docs, model = _fitted(spark, tables_dir, category, num_features)
    return features.long_form(model.transform(docs), "doc_id", {"tf": "raw_features", "tfidf": "tfidf"})


def normalize_vectors(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """One category's TF-IDF weights scaled to unit Euclidean length per document."""
    docs, model = _fitted(spark, tables_dir, category, num_features)
    long = features.long_form(model.transform(docs), "doc_id", {"tf": "raw_features", "weight": "features"})
    return long.select("doc_id", "bucket", "weight")


def document_features(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """One category's documents as dense 20-bucket unit TF-IDF vectors, as the cluster model sees them."""
    docs, model = _fitted(spark, tables_dir, category, num_features)
    return features.dense_features(model.transform(docs))


def _assigned(spark, tables_dir, category, num_features):
    docs, model = _fitted(spark, tables_dir, category, num_features)
    centers = clustering.collect_centers(read_centers(spark, tables_dir))
    points = features.dense_features(model.transform(docs).select("doc_id", "terms", "features"))
    return docs, model, centers, points


def assign_clusters(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """One category's documents with their nearest saved cluster centre and its distance."""
    _, _, centers, points = _assigned(spark, tables_dir, category, num_features)
    return clustering.assign_to_centers(points, centers).select("doc_id", "cluster_id", "distance")


def cluster_sizes_given_centers(
    spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Documents of one category per saved cluster centre, 0 for centres that get none."""
    _, _, centers, points = _assigned(spark, tables_dir, category, num_features)
    return clustering.cluster_sizes(clustering.assign_to_centers(points, centers), centers)


def cluster_model_agreement(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    old_model: str = "cluster_centers",
    new_model: str = "retrained_centers",
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Documents of one category per pair of labels that two saved models give them, to track drift.

    Labels of the two models are numbered independently; a model that did
    not drift gives each old label one new partner.
    """
    docs, model = _fitted(spark, tables_dir, category, num_features)
    points = features.dense_features(model.transform(docs))
    old, new = (clustering.collect_centers(read_centers(spark, tables_dir, name)) for name in (old_model, new_model))
    labelled = clustering.assign_to_centers(points, old).select("features", F.col("cluster_id").alias("old_cluster"))
    labelled = clustering.assign_to_centers(labelled, new, id_type="bigint")
    pairs = labelled.groupBy("old_cluster", F.col("cluster_id").alias("new_cluster"))
    return pairs.agg(F.count(F.lit(1)).alias("n_docs"))


def cluster_top_terms(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    top: int = 10,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Ten most frequent remaining terms of the documents nearest each saved centre."""
    docs, model, centers, _ = _assigned(spark, tables_dir, category, num_features)
    featurized = model.transform(docs)
    points = featurized.select(
        "terms", vector_to_array(F.col("features")).alias("features")
    )
    assigned = clustering.assign_to_centers(points, centers)
    counts = corpus.term_counts(assigned, ["cluster_id"])
    return corpus.top_terms(counts, "cluster_id", top)


def default_model_path(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> str:
    """Where the cluster model of ``category`` trained on ``tables_dir`` lives in the work folder.

    The path is keyed by the tables folder and the category, so models
    trained on different data never stand in for each other.
    """
    key = hashlib.sha1(f"{tables_dir.rstrip('/')}|{category}".encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/models/cluster-{key}"


def train_cluster_model_job(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    category: str = DEFAULT_CATEGORY,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Fit the cluster model on one category, save it (replacing an older one), label the documents."""
    docs = _documents(spark, tables_dir, category)
    model = clustering.fit_cluster_model(docs, _stop_words(spark, tables_dir), k, seed, num_features)
    models.save_model(model, model_path or default_model_path(spark, tables_dir, category))
    return model.transform(docs).select("doc_id", F.col("prediction").cast("int").alias("prediction"))


def cluster_category_sizes(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the topic model on one category and count the documents per topic; the model is not saved."""
    docs = _documents(spark, tables_dir, category)
    labels = clustering.fit_cluster_model(docs, _stop_words(spark, tables_dir), k, seed).transform(docs)
    return labels.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("n_docs"))


def fit_kmeans(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Fitted centres and how many points are nearest each (ties to the lower cluster)."""
    docs = _documents(spark, tables_dir, category)
    model = clustering.fit_cluster_model(docs, _stop_words(spark, tables_dir), k, seed, num_features)
    centers = clustering.model_centers(model)
    points = features.dense_features(model.transform(docs))
    sizes = clustering.cluster_sizes(clustering.assign_to_centers(points, centers), centers)
    table = spark.createDataFrame(centers, "cluster int, center array<double>")
    return table.join(sizes.withColumnRenamed("cluster_id", "cluster"), "cluster").select("cluster", "center", "n_docs")


def choose_topic_count(
    spark: SparkSession,
    tables_dir: str,
    category: str = DEFAULT_CATEGORY,
    counts: Sequence[int] = range(2, 21),
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Centres, cost and silhouette of one category's cluster model for each number of topics, to choose it by.

    All fits share one table of features. Numbers above that of the distinct vectors are left out.
    """
    docs, model = _fitted(spark, tables_dir, category, num_features)
    featurized = model.transform(docs).select("features").persist()
    distinct = clustering.distinct_vectors_up_to(featurized, max(counts, default=0))
    fits = {k: clustering.fit_centers(featurized, k) for k in counts if 1 < k <= distinct}
    measured = measure_fits(featurized.select(vector_to_array("features").alias("features")), fits)
    featurized.unpersist()
    rows = [(k, fits[k].tolist(), cost, silhouette) for k, (cost, silhouette) in measured.items()]
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double, silhouette double")


def load_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every stored row of every category with the saved cluster model.

    With no ``model_path`` the session's default model is used, trained
    first if this session has none yet. An explicit path must hold a model.
    """
    if model_path is None:
        model_path = default_model_path(spark, tables_dir)
        if not models.model_exists(spark, model_path):
            train_cluster_model_job(spark, tables_dir, model_path)
    model = models.load_model(model_path)
    docs = _documents(spark, tables_dir, None)
    return model.transform(docs).select("doc_id", F.col("prediction").cast("int").alias("prediction"))


def category_topic_sizes(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How the saved topic model spreads every stored category over its topics.

    One row per category (byte for byte, null included) and predicted topic:
    ``category``, ``prediction`` and ``n_docs``. Shows which categories the
    model trained on one category separates well and which collapse into a
    single topic.
    """
    labels = load_model(spark, tables_dir, model_path)
    cats = read_store(spark, tables_dir).select(F.col("_id").alias("doc_id"), "category")
    return labels.join(cats, "doc_id").groupBy("category", "prediction").agg(F.count(F.lit(1)).alias("n_docs"))


def corpus_vocabulary(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Distinct words of one category's corpus with occurrence and document counts."""
    docs = corpus.to_corpus(read_store(spark, tables_dir, category))
    return corpus.corpus_vocabulary(corpus.tokenize(docs, drop_empty=True))


def top_terms_per_category(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most frequent non-stop-word terms of each stored category."""
    store = read_store(spark, tables_dir)
    docs = store.select("category", F.col("_id").alias("doc_id"), F.col("article"))
    docs = docs.select("category", "doc_id", corpus_text(F.col("article")).alias("text"))
    terms = corpus.remove_stop_words(corpus.tokenize(docs), _stop_words(spark, tables_dir))
    return corpus.top_terms(corpus.term_counts(terms, ["category"]), "category", top)


def trending_terms(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The terms of each publication month whose share of articles rose most over the month before."""
    latest = dedupe_store_by_link(read_store(spark, tables_dir))
    month = F.trunc(publication_day(F.col("date")), "month")
    dated = latest.select(month.alias("month"), corpus_text(F.col("article")).alias("text")).where(F.col("month").isNotNull())
    terms = corpus.remove_stop_words(corpus.tokenize(dated), _stop_words(spark, tables_dir))
    return corpus.trending_terms(terms, top)


def approx_distinct_terms_per_category(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-stop-word terms per stored category."""
    store = read_store(spark, tables_dir)
    docs = store.select("category", corpus_text(F.col("article")).alias("text"))
    terms = corpus.remove_stop_words(corpus.tokenize(docs), _stop_words(spark, tables_dir))
    return corpus.approx_distinct_terms(terms, "category", rsd)


def document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of document length in tokens per stored category."""
    store = read_store(spark, tables_dir)
    docs = store.select("category", corpus_text(F.col("article")).alias("text"))
    return corpus.length_quantiles(corpus.tokenize(docs, drop_empty=True), "category")



# Reference SQL (DuckDB, tables registered as views under their names).
# Java's \s is [ \t\n\x0B\f\r]; a split drops trailing empty tokens, and an
# empty text gives one empty token.

_JOINED_SQL = "coalesce(array_to_string(list_filter(article, lambda x: x IS NOT NULL), ''), '')"
CLEAN_TEXT_SQL = f"regexp_replace(lower({_JOINED_SQL}), '[.,!?\\n]', ' ', 'g')"
_TRIMMED_SQL = "regexp_replace(t, '[ \\t\\n\\x0B\\f\\r]+$', '')"
TOKENS_SQL = (
    f"CASE WHEN t = '' THEN [''] WHEN {_TRIMMED_SQL} = '' THEN CAST([] AS VARCHAR[]) "
    f"ELSE regexp_split_to_array({_TRIMMED_SQL}, '[ \\t\\n\\x0B\\f\\r]') END"
)

JOIN_PARAGRAPHS_SQL = f"SELECT _id, {_JOINED_SQL} AS joined FROM article_store"

NORMALIZE_TEXT_SQL = f"SELECT _id, {CLEAN_TEXT_SQL} AS text FROM article_store"

TO_CORPUS_SQL = f"SELECT _id AS doc_id, {CLEAN_TEXT_SQL} AS text FROM article_store"

TOKENIZE_SQL = f"SELECT doc_id, {TOKENS_SQL} AS tokens FROM (SELECT _id AS doc_id, {CLEAN_TEXT_SQL} AS t FROM article_store)"

REMOVE_STOP_WORDS_SQL = f"""
WITH stop AS (SELECT list(word) AS words FROM stop_words),
tok AS ({TOKENIZE_SQL})
SELECT doc_id, list_filter(tokens, lambda x: NOT list_contains(stop.words, lower(x))) AS tokens FROM tok, stop
"""

CORPUS_VOCABULARY_SQL = f"""
WITH docs AS (SELECT _id AS doc_id, {CLEAN_TEXT_SQL} AS t FROM article_store WHERE category = 'asia'),
words AS (SELECT doc_id, unnest({TOKENS_SQL}) AS word FROM docs)
SELECT word, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs FROM words WHERE word <> '' GROUP BY word
"""

TOP_TERMS_PER_CATEGORY_SQL = f"""
WITH stop AS (SELECT list(word) AS words FROM stop_words),
docs AS (SELECT category, {CLEAN_TEXT_SQL} AS t FROM article_store),
terms AS (SELECT category, unnest(list_filter({TOKENS_SQL}, lambda x: NOT list_contains(stop.words, lower(x)))) AS term
          FROM docs, stop),
counts AS (SELECT category, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY category, term)
SELECT category, rank, term, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, term ASC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
"""

TRENDING_TERMS_SQL = f"""
WITH stop AS (SELECT list(word) AS words FROM stop_words),
docs AS (SELECT s._id, CAST(date_trunc('month', d.day) AS DATE) AS month, {CLEAN_TEXT_SQL} AS t
         FROM ({DEDUPE_STORE_BY_LINK_SQL}) s JOIN ({PUBLICATION_DAYS_SQL}) d ON s._id = d._id WHERE d.day IS NOT NULL),
totals AS (SELECT month, count(*) AS n FROM docs GROUP BY month),
terms AS (SELECT DISTINCT _id, month, unnest(list_filter({TOKENS_SQL}, lambda x: NOT list_contains(stop.words, lower(x)))) AS term
          FROM docs, stop),
counts AS (SELECT month, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY month, term),
rises AS (SELECT c.month, c.term, c.n, t.n AS articles, coalesce(p.n, 0) AS before, b.n AS articles_before
          FROM counts c JOIN totals t ON t.month = c.month
          JOIN totals b ON b.month + INTERVAL 1 MONTH = c.month
          LEFT JOIN counts p ON p.month = b.month AND p.term = c.term)
SELECT month, rank, term, n / articles AS share, before / articles_before AS previous_share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n * articles_before - before * articles DESC, term) AS INTEGER) AS rank
  FROM rises WHERE n * articles_before > before * articles)
WHERE rank <= 10
"""

WRITE_CORPUS_TEXT_SQL = f"SELECT '(' || _id || ',' || {CLEAN_TEXT_SQL} || ')' AS line FROM article_store WHERE category = 'asia'"


# MurmurHash3 (x86, 32-bit) of each word's UTF-8 bytes with seed 42, in
# DuckDB SQL over 64-bit integers kept below 2**32. Constants of the hash:
# block multipliers 0xcc9e2d51 and 0x1b873593, block addend 0xe6546b64,
# finaliser multipliers 0x85ebca6b and 0xc2b2ae35.
_MOD32 = 4294967296


def _mul32(a: str, b) -> str:
    return f"CAST((CAST({a} AS HUGEINT) * CAST({b} AS HUGEINT)) % {_MOD32} AS BIGINT)"


def _rotl32(x: str, r: int) -> str:
    return f"((({x}) << {r}) & 4294967295 | (({x}) >> {32 - r}))"


def _xor(a: str, b: str) -> str:
    return f"xor(CAST({a} AS BIGINT), CAST({b} AS BIGINT))"


def _mix_block(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 3432918353), 15), 461845907)


def _byte(i: str) -> str:
    digits = "'0123456789ABCDEF'"
    return (
        f"((instr({digits}, substr(hx, 2 * ({i}) + 1, 1)) - 1) * 16"
        f" + (instr({digits}, substr(hx, 2 * ({i}) + 2, 1)) - 1))"
    )


def _block(j: str) -> str:
    return " + ".join(f"{_byte(f'4 * ({j}) + {t}')} * {256 ** t}" for t in range(4))


_TAIL_SQL = " + ".join(
    f"CASE WHEN 4 * (nb // 4) + {t} < nb THEN {_byte(f'4 * (nb // 4) + {t}')} * {256 ** t} ELSE 0 END" for t in range(3)
)
_STEP_SQL = f"CAST((CAST({_rotl32(_xor('h', _mix_block('k')), 13)} AS HUGEINT) * 5 + 3864292196) % {_MOD32} AS BIGINT)"
_BODY_SQL = f"list_reduce(list_transform(range(nb // 4), lambda j: {_block('j')}), lambda h, k: {_STEP_SQL}, CAST(42 AS BIGINT))"


def bucket_sql(words: str, buckets: int = 20) -> str:
    """CTE chain mapping each ``word`` of CTE ``words`` to its hash bucket."""
    return f"""
mh_n AS (SELECT word, hex(encode(word)) AS hx, CAST(length(hex(encode(word))) / 2 AS BIGINT) AS nb FROM {words}),
mh_b AS (SELECT word, nb, {_BODY_SQL} AS h0, {_TAIL_SQL} AS tw FROM mh_n),
mh_t AS (SELECT word, nb, CASE WHEN nb % 4 > 0 THEN {_xor('h0', _mix_block('tw'))} ELSE h0 END AS h1 FROM mh_b),
mh_1 AS (SELECT word, {_xor('h1', 'nb')} AS h FROM mh_t),
mh_2 AS (SELECT word, {_mul32(_xor('h', 'h >> 16'), 2246822507)} AS h FROM mh_1),
mh_3 AS (SELECT word, {_mul32(_xor('h', 'h >> 13'), 3266489909)} AS h FROM mh_2),
mh_4 AS (SELECT word, {_xor('h', 'h >> 16')} AS h FROM mh_3),
buckets AS (SELECT word, CAST(((CASE WHEN h >= 2147483648 THEN h - {_MOD32} ELSE h END) % {buckets} + {buckets}) % {buckets} AS INTEGER) AS bucket
            FROM mh_4)"""


def _terms_sql(where: str) -> str:
    return f"""
stop AS (SELECT list(word) AS words FROM stop_words),
docs AS (SELECT _id AS doc_id, {CLEAN_TEXT_SQL} AS t FROM article_store {where}),
terms AS (SELECT doc_id, unnest(list_filter({TOKENS_SQL}, lambda x: NOT list_contains(stop.words, lower(x)))) AS word
          FROM docs, stop),
words AS (SELECT DISTINCT word FROM terms),{bucket_sql('words')},
tf AS (SELECT doc_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM terms JOIN buckets USING (word) GROUP BY doc_id, bucket)"""


HASHED_TF_SQL = f"WITH {_terms_sql('')} SELECT doc_id, bucket, tf FROM tf"

_ASIA_FEATURES_SQL = f"""{_terms_sql("WHERE category = 'asia'")},
n AS (SELECT count(*) AS n_docs FROM docs),
df AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket),
tfidf AS (SELECT tf.doc_id, tf.bucket, tf.tf, tf.tf * ln((n.n_docs + 1.0) / (df.df + 1.0)) AS tfidf
          FROM tf JOIN df USING (bucket), n),
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM tfidf GROUP BY doc_id),
weights AS (SELECT doc_id, bucket, tf, tfidf, CASE WHEN norm > 0 THEN tfidf / norm ELSE 0.0 END AS weight
            FROM tfidf JOIN norms USING (doc_id)),
dense AS (SELECT d.doc_id, list(coalesce(w.weight, 0.0) ORDER BY b.bucket) AS features
          FROM docs d CROSS JOIN (SELECT CAST(range AS INTEGER) AS bucket FROM range(20)) b
          LEFT JOIN weights w ON w.doc_id = d.doc_id AND w.bucket = b.bucket
          GROUP BY d.doc_id)"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {_ASIA_FEATURES_SQL}
SELECT b.bucket, CAST(coalesce(df.df, 0) AS BIGINT) AS df,
       ln((n.n_docs + 1.0) / (coalesce(df.df, 0) + 1.0)) AS idf, n.n_docs
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(20)) b LEFT JOIN df USING (bucket), n
"""

TF_IDF_SQL = f"WITH {_ASIA_FEATURES_SQL} SELECT doc_id, bucket, tf, tfidf FROM tfidf"

NORMALIZE_VECTORS_SQL = f"WITH {_ASIA_FEATURES_SQL} SELECT doc_id, bucket, weight FROM weights"

DOCUMENT_FEATURES_SQL = f"WITH {_ASIA_FEATURES_SQL} SELECT doc_id, features FROM dense"

_ASSIGNED_SQL = f"""{_ASIA_FEATURES_SQL},
dist AS (SELECT dense.doc_id, c.cluster_id, list_distance(dense.features, c.center) AS distance
         FROM dense CROSS JOIN cluster_centers c),
assigned AS (SELECT doc_id, cluster_id, distance FROM (
               SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY distance, cluster_id) AS rn FROM dist)
             WHERE rn = 1)"""

ASSIGN_CLUSTERS_SQL = f"WITH {_ASSIGNED_SQL} SELECT doc_id, cluster_id, distance FROM assigned"

CLUSTER_SIZES_GIVEN_CENTERS_SQL = f"""
WITH {_ASSIGNED_SQL}
SELECT c.cluster_id, count(a.doc_id) AS n_docs
FROM cluster_centers c LEFT JOIN assigned a ON a.cluster_id = c.cluster_id GROUP BY c.cluster_id
"""

CLUSTER_TOP_TERMS_SQL = f"""
WITH {_ASSIGNED_SQL},
counts AS (SELECT a.cluster_id, t.word AS term, count(*) AS n
           FROM terms t JOIN assigned a USING (doc_id) WHERE t.word <> '' GROUP BY a.cluster_id, t.word)
SELECT cluster_id, rank, term, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, term ASC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
"""
