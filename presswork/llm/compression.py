"""Quality scores from how well text compresses next to good and bad examples.

One zstandard dictionary is built from text labelled good and one from text
labelled bad. Text compresses better with the dictionary that it resembles, and
the difference of the two sizes, relative to the text's own size, is turned into a
probability by a logistic curve fitted on labelled documents that neither
dictionary has seen.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.labels import fold, labelled_sample
from presswork.llm.words import read_table

# Labelled documents of each class that the model is fitted on, at most; half go into the dictionaries.
PER_CLASS = 2000
DICTIONARY_BYTES = 512 * 1024
# Text is compressed in blocks of this size, so that a dictionary counts as much at the end of a long text as at its start.
BLOCK_BYTES = 2048
LEVEL = 3
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
SEED = 5


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def logistic_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with both classes weighing the same; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge * w
        curve = (x * (share * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


class CompressionModel:
    """Two dictionaries and a calibration curve."""

    def __init__(self, good: bytes, bad: bytes, curve: np.ndarray | None = None):
        self.good, self.bad, self.curve = good, bad, curve
        self._open()

    def _open(self) -> None:
        self.compressors = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data)) for data in (self.good, self.bad)
        ]

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "curve": self.curve}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def difference(self, text: str) -> float:
        """Bytes saved per byte of text; the higher, the nearer the text is to the good examples."""
        blocks = _blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return (bad - good) / max(1, sum(map(len, blocks)))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] * self.difference(text) + self.curve[1], -30, 30))))


def _dictionary(texts: list[str]) -> bytes:
    """The most useful pieces of the texts, as zstandard's trainer picks them; the texts themselves where they are too few."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no text"


def fit(sample: list[tuple[str, int]], good_share: float = 0.5) -> CompressionModel:
    """Fit on pairs of text and label, 1 for good.

    ``good_share`` is the share of good text among the documents to be scored,
    which the sample need not reflect. Without examples of both classes every
    score is one half.
    """
    by_class = {label: [t for t, own in sample if own == label] for label in (0, 1)}
    model = CompressionModel(*(_dictionary(by_class[label][::2]) for label in (1, 0)))
    rest = [(t, label) for label, texts in by_class.items() for t in texts[1::2]]
    model.curve = np.zeros(2)
    if len({label for _, label in rest}) == 2:
        model.curve = logistic_curve(np.array([model.difference(t) for t, _ in rest]), np.array([label for _, label in rest]))
        model.curve[1] += np.log(good_share / (1 - good_share))
    return model


@lru_cache(2)
def _loaded(data: bytes) -> CompressionModel:
    return pickle.loads(data)


def quality_score(spark: SparkSession, text: Column, model: CompressionModel) -> Column:
    """Probability from 0 to 1 that each whole text is good; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = _loaded(shared.value)
        return pa.array((own.score(t.as_py() or "") for t in texts), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``; labels of every fourth fold are never learnt from."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    known = labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    good_share = known.agg(F.avg("quality")).first()[0]
    model = fit(labelled_sample(docs, known, "quality", PER_CLASS, SEED), good_share)
    return docs.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        quality_score(spark, F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
