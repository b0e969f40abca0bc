"""How well k-means with different numbers of clusters fits the same points."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Models = dict[int, np.ndarray]  # centres, one per row, by number of clusters


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack([((x - center) ** 2).sum(axis=1) for center in centers], axis=1)


def _added(points: DataFrame, models: Models, part: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each model, the sum over all points of what ``part`` makes of the model's key, a block of points and their distances to its centres."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            for k, centers in models.items():
                totals[k] = totals.get(k, 0.0) + part(k, x, _squared_distances(x, centers))
        for k, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, k)), pa.array(np.arange(total.size)), pa.array(np.ravel(total))], names=["k", "place", "value"]
            )

    sums = points.select("features").mapInArrow(parts, "k long, place long, value double").groupBy("k", "place").agg(F.sum("value").alias("value"))
    out: dict[int, dict[int, float]] = {k: {} for k in models}
    for row in sums.collect():  # a few numbers per cluster
        out[row.k][row.place] = row.value
    return {k: np.array([values[i] for i in range(len(values))]) for k, values in out.items()}


def measure_fits(points: DataFrame, models: Models) -> dict[int, tuple[float, float]]:
    """``(cost, silhouette)`` of each model over all ``features`` (``array<double>``), in two passes for all models.

    Points belong to their nearest centre, the first if tied. The mean squared
    distance from a point to a cluster follows from the cluster's size, sum and
    sum of squares, so no two points are ever compared.
    """
    if not models:
        return {}

    def members(k: int, x: np.ndarray, distances: np.ndarray) -> np.ndarray:
        own = np.eye(distances.shape[1])[distances.argmin(axis=1)]
        return np.column_stack([own.sum(axis=0), own.T @ (x * x).sum(axis=1), own.T @ distances.min(axis=1), own.T @ x])

    clusters = {k: flat.reshape(len(models[k]), -1) for k, flat in _added(points, models, members).items() if len(flat)}

    def widths(k: int, x: np.ndarray, distances: np.ndarray) -> np.ndarray:
        sizes, squares, sums = clusters[k][:, 0], clusters[k][:, 1], clusters[k][:, 3:]
        own = distances.argmin(axis=1)
        row = np.arange(len(x))
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = (x * x).sum(axis=1)[:, None] + (squares - 2 * x @ sums.T) / sizes
            mean = np.where(sizes > 0, np.maximum(mean, 0.0), np.inf)
            a = mean[row, own] * sizes[own] / (sizes[own] - 1)  # the point itself adds no distance
            mean[row, own] = np.inf
            b = mean.min(axis=1)
            width = (b - a) / np.maximum(a, b)
        return np.array([np.where((sizes[own] > 1) & np.isfinite(b) & np.isfinite(width), width, 0.0).sum()])

    total = _added(points, {k: models[k] for k in clusters}, widths)
    return {k: (float(c[:, 2].sum()), float(total[k][0] / c[:, 0].sum())) for k, c in clusters.items()}
