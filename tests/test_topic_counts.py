"""Cost and silhouette of cluster fits against all pairs of points."""

from __future__ import annotations

import numpy as np
import pytest

from presswork.operators.topic_counts import measure_fits
from presswork.plans import analysis


def by_all_pairs(x, centers):
    to_centers = ((x[:, None] - centers[None]) ** 2).sum(axis=2)
    own = to_centers.argmin(axis=1)
    pairs = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    widths = []
    for i, c in enumerate(own):
        mates = [j for j in range(len(x)) if own[j] == c and j != i]
        others = [pairs[i, own == o].mean() for o in set(own) - {c}]
        if not mates or not others:
            widths.append(0.0)
            continue
        a, b = pairs[i, mates].mean(), min(others)
        widths.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return to_centers.min(axis=1).sum(), np.mean(widths)


def _points(spark, x):
    return spark.createDataFrame([(row,) for row in x.tolist()], "features array<double>")


def test_equals_all_pairs(spark):
    draw = np.random.default_rng(1)
    x = np.vstack([draw.normal(size=(40, 3)), draw.normal(size=(20, 3)) + 5, [[50.0, 0, 0]], np.zeros((5, 3))])
    models = {
        2: np.array([[0.0, 0, 0], [5, 5, 5]]),
        3: np.array([[0.0, 0, 0], [0.0, 0, 0], [50, 0, 0]]),  # a tie leaves the second without points; one stands alone
        4: draw.normal(size=(4, 3)) * 3,
        1: np.array([[1.0, 1, 1]]),
    }
    got = measure_fits(_points(spark, x).repartition(5), models)
    for k, centers in models.items():
        assert got[k] == pytest.approx(by_all_pairs(x, centers), abs=1e-9)
    assert measure_fits(_points(spark, x[:0]), models) == {} == measure_fits(_points(spark, x), {})


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_category(spark, data_root, folder):
    tables = str(data_root / folder)
    x = np.array([r.features for r in analysis.document_features(spark, tables).collect()])
    rows = analysis.choose_topic_count(spark, tables).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, min(20, len(np.unique(x, axis=0))) + 1))
    spread = ((x - x.mean(axis=0)) ** 2).sum()
    for r in rows:
        assert len(r.centers) <= r.k and r.cost <= spread + 1e-9
        assert (r.cost, r.silhouette) == pytest.approx(by_all_pairs(x, np.array(r.centers)), abs=1e-7)
