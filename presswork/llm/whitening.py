"""Whiten vectors along their main directions, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never squared into a covariance matrix. From a start
vector v the method alternates between the products Xv, one number per row, and
X'u, one per dimension, and orthogonalises each result against all before it.
What it collects is a small bidiagonal matrix whose singular values and vectors
lead to those of X.

The long vectors u are not stored. Each is X times a short vector w, so a task
makes its part of u from its own rows and passes it straight on into X'u: one
pass over the rows for each step, which leaves nothing behind that a lost
executor could take with it. Orthogonalising u needs no pass either, because
u'Xv is (X'u)'v, and X'u of earlier steps is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.nearest import quantize
from presswork.llm.stored import stored
from presswork.llm.words import read_table

COMPONENTS = 4
SEED = 0
# Residual of a component, relative to the largest deviation, at which it counts as found.
TOLERANCE = 1e-14
# A step whose new direction is shorter than this, relative to the largest, has nothing new in it.
_EXHAUSTED = 1e-10
_LONGS = pa.large_list(pa.int64())


class Whitening(NamedTuple):
    """Directions of greatest variance of ``n`` vectors; all fields are small."""

    n: int
    sums: np.ndarray  # per dimension
    squares: int  # sum over the rows of all squared components
    axes: np.ndarray  # one unit vector per row
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float  # largest entry of the whitened rows' covariance minus the identity

    def projection(self) -> np.ndarray:
        """What centred rows are multiplied with to whiten them."""
        return (self.axes / np.sqrt(self.variances)[:, None]).T


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; the missing components of shorter ones are zero."""
    lists = column.cast(_LONGS)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _summed(vectors: DataFrame, whitening: Whitening, part) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a block of centred rows: an array of one size for all blocks."""
    sums, n = whitening.sums, whitening.n

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            made = part(_rows(batch.column(0), len(sums)) - sums / n)
            total = made if total is None else total + made
        if total is not None:
            flat = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])

    added = vectors.select("vector").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(added.collect())])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, seed: int = SEED) -> Whitening | None:
    """Fit on every different ``vector`` (``array<bigint>``) once; None if there is none.

    Vectors that differ in length are filled up with zeros. If they span fewer
    than ``components`` dimensions, there are only as many axes. The driver
    holds vectors of one number per dimension, two for each step.
    """
    different = stored(vectors.select("vector").distinct())
    n = different.count()
    dimensions = (
        different.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"))
    )
    by_place = sorted(dimensions.collect())
    if not by_place:
        return None
    start = Whitening(n, np.array([r.s for r in by_place]), sum(r.q for r in by_place), np.empty((0, len(by_place))), np.empty(0), np.empty(0), 0.0)
    # Sum of squares around the mean, in whole numbers until the division.
    total = (n * start.squares - sum(r.s**2 for r in by_place)) / n
    different.persist()  # read once for each step
    axes, deviations = _bidiagonalise(different, start, components, total, seed)
    fitted = start._replace(axes=axes, variances=deviations**2 / n, explained=deviations**2 / (total or 1))
    fitted = fitted._replace(identity_error=_identity_error(different, fitted))
    different.unpersist()
    return fitted


def _orthogonal(x: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``x`` without its part along the rows of ``to``; done twice, as rounding leaves some of it the first time."""
    for _ in range(2):
        x = x - (to @ x) @ to
    return x


def _bidiagonalise(rows: DataFrame, start: Whitening, components: int, total: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first right singular vectors of the centred rows, and their singular values."""
    width, floor = len(start.sums), _EXHAUSTED * total**0.5
    draw = np.random.default_rng(seed)
    right = np.empty((0, width))  # v of each step
    short = np.empty((0, width))  # w, where u = Xw
    back = np.empty((0, width))  # X'u
    directions, values = np.empty((0, 0)), np.empty(0)
    v = draw.normal(size=width)
    while total:
        v /= np.linalg.norm(v)
        # u'Xv for all earlier u; taking it from v leaves a w whose Xw is orthogonal to them.
        w = v - (back @ v) @ short
        made = _summed(rows, start, lambda x, w=w: np.append((u := x @ w) @ x, u @ u))
        z, squared = made[:-1], made[-1]
        again = short @ z
        w, z, length = w - again @ short, z - again @ back, max(0.0, squared - again @ again) ** 0.5
        scale = 1 / length if length > floor else 0.0
        right, short, back = np.vstack([right, v]), np.vstack([short, w * scale]), np.vstack([back, z * scale])
        bidiagonal = back @ right.T
        left, values, directions = np.linalg.svd(bidiagonal)
        if len(right) == width:
            break
        v = _orthogonal(back[-1], right)
        if np.linalg.norm(v) <= floor:
            # No new direction follows from the start. Others may exist, such as those of equal variance, unless too little is left.
            if len(values) >= components and total - (values**2).sum() < values[components - 1] ** 2:
                break
            if total - (values**2).sum() <= _EXHAUSTED * total:
                break
            v = _orthogonal(draw.normal(size=width), right)
        elif len(values) > components:
            residuals = left.T[:components] @ (back - bidiagonal @ right)
            if np.linalg.norm(residuals, axis=1).max() <= TOLERANCE * values[0]:
                break
    found = np.flatnonzero(values[:components] > floor)
    return (directions[found] @ right if len(found) else right[:0]), values[found]


def _identity_error(different: DataFrame, whitening: Whitening) -> float:
    size, project = len(whitening.axes), whitening.projection()
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([x @ project, np.ones(len(x))])
        return y.T @ y

    made = _summed(different, whitening, moments).reshape(size + 1, size + 1) / whitening.n
    mean = made[-1, :-1]
    return float(np.abs(made[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """The rows of ``vectors`` with ``whitened array<double>``, one number per axis, and ``deviation decimal(38,0)``.

    The deviation is the squared distance from the mean times n squared, exactly.
    """
    n, sums, project = whitening.n, whitening.sums, whitening.projection()
    squared_sums = sum(int(s) ** 2 for s in sums)

    @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
    def placed(column: pa.Array) -> pa.Array:
        x = _rows(column, len(sums))
        own, shared = (x * x).sum(axis=1).tolist(), (x @ sums).tolist()
        exact = [Decimal(n * n * q - 2 * n * p + squared_sums) for q, p in zip(own, shared)]
        whitened = (x - sums / n) @ project
        ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ravel(whitened)))
        return pa.StructArray.from_arrays([lists, pa.array(exact, pa.decimal128(38, 0))], names=["whitened", "deviation"])

    return vectors.withColumn("_placed", placed("vector")).select(*vectors.columns, "_placed.whitened", "_placed.deviation")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole vector of ``embeddings`` along the four main directions, with measures of the fit.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector")).dropna(subset=["vector"])
    whitening = fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if whitening is None:
        return spark.createDataFrame([], schema)
    along = whiten(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
    return along.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, whitening.explained.tolist())), F.col("axis") + 1).alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )
