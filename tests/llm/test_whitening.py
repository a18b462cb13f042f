"""Whitened vectors against NumPy's own eigenvectors."""

import math

import numpy as np
import pytest

from arenaflow.llm.whitening import bidiagonalise, whiten


@pytest.mark.parametrize("spread", [[9, 7, 5, 3, 2, 1], [5, 5, 5, 2, 2, 1], [4, 4, 4, 4, 4, 4], [3, 2, 1, 0, 0, 0], [0] * 6])
def test_bidiagonal_has_the_singular_values(spread):
    rng = np.random.default_rng(3)
    x = np.linalg.qr(rng.standard_normal((40, 6)))[0] * spread @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
    right, middle = bidiagonalise(lambda p: ((x @ p) @ (x @ p), x.T @ (x @ p)), 6)
    assert np.allclose(right.T @ right, np.eye(6), atol=1e-13)
    assert np.allclose(np.linalg.svd(middle, compute_uv=False), spread, atol=1e-10)
    _, values, turned = np.linalg.svd(middle)
    assert np.allclose(np.linalg.norm(x @ right @ turned.T, axis=0), values, atol=1e-7)


def test_rows_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(7)
    data = (rng.standard_normal((500, 12)) * np.linspace(1, 0.1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(900 + i, rows[0][1], 1) for i in range(50)]
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0], []]
    rows += [(1000 + i, v, 2) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(6)
    got = whiten(table).toPandas()
    assert len(got) == 4 * 550 and set(got.vec_id) == {*range(500), *range(900, 950)}

    x = np.floor(256 * data.astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = got[got.vec_id < 500].sort_values(["vec_id", "component"])
    assert (got.n == n).all() and (got.identity_error < 1e-10).all()
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 4).tolist()
    for k in range(1, 5):
        part = got[got.component == k]
        want = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(part.whitened), np.abs(want), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-10)


def test_tables_without_spread(spark):
    kind = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], kind)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).isEmpty()
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [3.0, 2.0])], kind)).collect()
    assert sorted((r.vec_id, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line) == [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0)]


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [float(i % 2) * 1e12, 1.0]) for i in range(10)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.deviation for r in found} == {None} and len(found) == 10
