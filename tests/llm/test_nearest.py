from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from presswork.llm import nearest

VECTORS = "vec_id long, embedding array<float>"


def by_brute_force(rows, step, top=5):
    """rows: (id, integer vector or None)."""
    usable = [(i, v) for i, v in rows if v is not None and i is not None]
    out = []
    for q, a in usable:
        if q % step == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:top])]
    return sorted(out)


def as_integers(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


@pytest.mark.parametrize("tile, fan_in", [(4096, 64), (7, 2)])
def test_equals_brute_force_with_ties(spark, monkeypatch, tile, fan_in):
    for name, value in (("QUERY_TILE", tile), ("CANDIDATE_TILE", tile), ("FAN_IN", fan_in)):
        monkeypatch.setattr(nearest, name, value)
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.5, -0.25]) for _ in range(3)]) for i in range(90)]
    rows += [(90, None), (91, [1.0, None, 0.0]), (92, [float("nan"), 0.0, 0.0]), (93, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0]), (94, [9.0, 9.0]), (95, [])]
    vectors = spark.createDataFrame(rows, VECTORS).select("vec_id", nearest.quantize(F.col("embedding")).alias("vector"))
    got = nearest.top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors)
    assert sorted(map(tuple, got.collect())) == by_brute_force([(i, as_integers(v)) for i, v in rows], 10)


def test_scores_beyond_double_precision(spark):
    big = 2**31 - 1
    rows = [(0, [big, 1]), (1, [big, 2]), (2, [big, 3]), (3, [-big, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest.top_inner_products(vectors.filter("vec_id = 0"), vectors, top=2)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2, big * big + 3), (0, 2, 1, big * big + 2)]


def test_whole_table_and_empty_table(spark, sf001):
    rows = [(r.vec_id, as_integers(r.embedding)) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, sf001).collect())) == by_brute_force(rows, 50)
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest.top_inner_products(none, none).count() == 0
