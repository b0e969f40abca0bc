"""Hashed TF-IDF features, in vector form for models and long form for reports.

The feature chain is the cluster model's: cleaning, tokens, stop-word
removal, ``HashingTF`` (MurmurHash3, seed 42, non-negative modulus), ``IDF``
with ``ln((N+1)/(df+1))`` and an L2 ``Normalizer``. Hashing needs no
vocabulary and no shuffle; IDF is one aggregation of ``numFeatures`` counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.config import DEFAULT_NUM_FEATURES
from presswork.functions.text import CLEAN_PUNCTUATION
from presswork.operators.corpus import stop_words_remover, tokenizer


def cleaning_stage(sep: str = "") -> SQLTransformer:
    """Join the ``article`` paragraphs and clean them into ``text``, as a saved stage.

    Keeping the cleaning inside the model means scoring cleans exactly as
    training did.
    """
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'")
    pattern = CLEAN_PUNCTUATION.replace("\n", "\\n")
    return SQLTransformer(
        statement=(
            "SELECT *, regexp_replace(lower(translate(coalesce(array_join(article, '"
            + sep_sql
            + "'), ''), 'Σ', 'σ')), '"
            + pattern
            + "', ' ') AS text FROM __THIS__"
        )
    )


def feature_stages(stop_words: list[str], num_features: int = DEFAULT_NUM_FEATURES, sep: str = "") -> list:
    """Cleaning, tokens, terms, raw counts, TF-IDF and unit features."""
    return [
        cleaning_stage(sep),
        tokenizer("text", "tokens"),
        stop_words_remover(stop_words, "tokens", "terms"),
        HashingTF(inputCol="terms", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ]


def hashing_stages(stop_words: list[str], num_features: int = DEFAULT_NUM_FEATURES, sep: str = "") -> list:
    """The stages up to raw hashed counts; they need no fitting."""
    return feature_stages(stop_words, num_features, sep)[:4]


def fit_features(articles: DataFrame, stop_words: list[str], num_features: int = DEFAULT_NUM_FEATURES, sep: str = "") -> PipelineModel:
    """Fit the feature chain (only IDF learns anything) on articles with an ``article`` column."""
    return Pipeline(stages=feature_stages(stop_words, num_features, sep)).fit(articles)


def hashed_counts(articles: DataFrame, stop_words: list[str], num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Articles with ``terms`` and ``raw_features`` (no fitting needed)."""
    return PipelineModel(stages=hashing_stages(stop_words, num_features)).transform(articles)


def long_form(df: DataFrame, id_col: str, vec_cols: dict[str, str]) -> DataFrame:
    """Explode vectors into one row per non-zero bucket of the first vector."""
    names = list(vec_cols)
    arrays = F.arrays_zip(*[vector_to_array(F.col(c)).alias(n) for n, c in vec_cols.items()])
    exploded = df.select(F.col(id_col).alias("doc_id"), F.posexplode(arrays).alias("bucket", "v"))
    return exploded.where(F.col(f"v.{names[0]}") != 0).select(
        "doc_id", F.col("bucket").cast("int").alias("bucket"), *[F.col(f"v.{n}").alias(n) for n in names]
    )


def hashed_tf(counted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, bucket, tf)`` for each bucket holding at least one term."""
    return long_form(counted, id_col, {"tf": "raw_features"})


def document_frequency(feature_model: PipelineModel) -> DataFrame:
    """Documents per bucket, IDF and corpus size, for every bucket.

    Read from the fitted ``IDFModel``: Spark already aggregated the document
    frequencies while fitting, and the result has exactly ``numFeatures``
    rows, so it is built from that bounded array.
    """
    idf_model = next(s for s in feature_model.stages if isinstance(s, IDFModel))
    n_docs = int(idf_model.numDocs)
    rows = [
        (int(b), int(df), float(w), n_docs)
        for b, (df, w) in enumerate(zip(idf_model.docFreq, idf_model.idf.toArray()))
    ]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "bucket int, df long, idf double, n_docs long")


def dense_features(featurized: DataFrame, id_col: str = "doc_id", col: str = "features") -> DataFrame:
    """``(doc_id, features)`` with the unit vector as a dense ``array<double>``."""
    return featurized.select(F.col(id_col).alias("doc_id"), vector_to_array(F.col(col)).alias("features"))
