"""Nearest-centre assignment, the k guard and the saved cluster model."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from presswork.plans import analysis
from presswork.schemas import STORED_ARTICLE_SCHEMA
from presswork.sources import models

CENTERS = [(0, [0.0, 0.0]), (1, [2.0, 0.0])]


def _store(spark):
    # Invented articles with only three distinct cleaned texts.
    rows = [
        (f"{i:024x}", f"http://w/asia/{i}.html", "asia", "t", "a", "d", [text])
        for i, text in enumerate(["bank trade", "bank trade", "rose fell", "waits", "rose fell", "bank trade"])
    ]
    return spark.createDataFrame(rows, STORED_ARTICLE_SCHEMA)


def test_missing_model_fails_clearly(workdir):
    try:
        models.load_model(workdir + "/nothing-here")
    except models.ModelNotFoundError as err:
        assert "nothing-here" in str(err)
    else:
        raise AssertionError("expected ModelNotFoundError")


def test_cluster_jobs_on_the_table(spark, sf001, workdir):
    labels = analysis.train_cluster_model_job(spark, sf001, model_path=workdir + "/model")
    n_asia = spark.read.parquet(f"{sf001}/article_store.parquet").where("category = 'asia'").count()
    rows = labels.collect()
    assert len(rows) == n_asia
    assert all(0 <= r.prediction < 10 for r in rows)
    loaded = {r.doc_id: r.prediction for r in analysis.load_model(spark, sf001, workdir + "/model").collect()}
    assert all(loaded[r.doc_id] == r.prediction for r in rows)
    fitted = analysis.fit_kmeans(spark, sf001).collect()
    assert sum(r.n_docs for r in fitted) == n_asia
    assert all(0.0 <= x <= 1.0 for r in fitted for x in r.center)
    sizes = analysis.cluster_sizes_given_centers(spark, sf001).collect()
    assert sum(r.n_docs for r in sizes) == n_asia and len(sizes) == 10
    assert {r.cluster_id: r.n_docs for r in sizes}[9] == 0
    feats = analysis.document_features(spark, sf001).collect()
    for r in feats:
        s = sum(x * x for x in r.features)
        assert s == 0 or math.isclose(s, 1.0, rel_tol=1e-9)


def test_models_agree_with_themselves_and_counts_add_up(spark, sf001):
    same = analysis.cluster_model_agreement(spark, sf001, new_model="cluster_centers").collect()
    assert same and all(r.old_cluster == r.new_cluster for r in same)
    sizes = {r.cluster_id: r.n_docs for r in analysis.cluster_sizes_given_centers(spark, sf001).collect() if r.n_docs}
    drift = analysis.cluster_model_agreement(spark, sf001).groupBy("old_cluster").agg(F.sum("n_docs").alias("n")).collect()
    assert {r.old_cluster: r.n for r in drift} == sizes
