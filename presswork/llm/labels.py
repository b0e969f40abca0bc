"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, 0 to ``folds - 1``, from the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int) -> list[tuple[str, int]]:
    """At most ``per_class`` pairs of text and label for each of the labels 0 and 1, in an order drawn by hash.

    Rows without id, text or label are left out. Only the ids chosen are joined
    to the documents, so the driver gets ``2 * per_class`` texts at most.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    chosen = [known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    texts = docs.select("doc_id", "text").dropna()
    joined = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy(order, "doc_id")
    return [(r.text, r.label) for r in joined.limit(2 * per_class).collect()]
