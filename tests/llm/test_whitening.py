from __future__ import annotations

import numpy as np
import pytest

from presswork.llm.whitening import fit_whitening, whiten, whitened_embeddings


def check(spark, rows, width):
    """Compare a fit and all whitened rows with the eigenvectors of the covariance matrix."""
    vectors = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, vector array<long>, whitened string")
    fitted = fit_whitening(vectors.drop("whitened"))
    filled = [tuple(r) + (0,) * (width - len(r)) for r in rows]
    x, different = np.array(filled), np.array(sorted(set(filled)))
    n, mean = len(different), different.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True).reshape(width, width))
    wanted = min(4, int((values > 1e-9 * max(1, values.max())).sum()))
    assert fitted.n == n and len(fitted.axes) == wanted
    assert np.allclose(fitted.variances, values[::-1][:wanted], rtol=1e-9)
    assert fitted.identity_error < 1e-9
    placed = whiten(vectors.drop("whitened"), fitted).orderBy("vec_id").collect()
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, different.sum(axis=0))) for row in x]
    assert [int(r.deviation) for r in placed] == exact
    return fitted, np.array([r.whitened for r in placed]), (x - mean) @ axes[:, ::-1][:, :wanted] / np.sqrt(values[::-1][:wanted])


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(200, 12)) * np.arange(1, 13) * 20).astype(int).tolist()
    _, got, expected = check(spark, rows + [rows[0]] * 300, 12)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-9)


def test_equal_variances_few_dimensions_and_one_row(spark):
    step = 100 * np.eye(6, dtype=int)
    check(spark, step.tolist() + (-step).tolist(), 6)  # all directions vary alike
    check(spark, [[i, 2 * i, -i, 5] for i in range(9)], 4)  # one direction only
    check(spark, [[1, 2], [3], [], [4, 4]], 2)  # short vectors are filled up
    check(spark, [[7, 7]] * 3, 2)


def test_early_stop_in_many_dimensions(spark):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(400, 60)) * np.r_[2000, 1000, 700, 400, np.full(56, 3)]).astype(int).tolist()
    _, got, expected = check(spark, rows, 60)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    tables = str(data_root / folder)
    stored = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    whole = {r.vec_id: r.embedding for r in stored if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)}
    x = np.floor(256 * np.array(list(whole.values()), dtype=float))
    different = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - different.mean(axis=0)) @ axes / np.sqrt(values)
    got = whitened_embeddings(spark, tables).toPandas()
    assert len(got) == 4 * len(whole) and set(got.n) == {len(different)} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(whole)].to_numpy()
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values / np.trace(np.cov(different.T, bias=True)))


def test_missing_vectors_and_empty_table(spark, workdir):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])]
    spark.createDataFrame(odd, "vec_id long, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    assert whitened_embeddings(spark, workdir).count() == 0
