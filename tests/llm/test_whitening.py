"""Whitening against a dense eigensolver on small tables, and the solver on hard spectra."""

import numpy as np
import pytest

from eventide.llm.qd_solver import principal_directions, triangle
from eventide.llm.whitening import whitened_components

VECTORS = "vec_id long, embedding array<float>, label int, component string, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, None, "x", "y") for k, v in enumerate(vectors)], VECTORS)


def _spectra():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    frame = np.linalg.qr(rng.standard_normal((40, 12)))[0]
    yield "ordinary", rng.standard_normal((50, 12))
    yield "falling over sixteen decades", rng.standard_normal((50, 12)) * np.logspace(0, -8, 12)
    yield "equal values", frame * np.repeat([3.0, 2.0, 1.0], 4) @ turn
    yield "all equal", np.vstack([np.eye(12)] * 3)
    yield "almost equal", frame * (1 + 1e-6 * np.arange(12)) @ turn
    yield "rank 3", rng.standard_normal((50, 3)) @ rng.standard_normal((3, 12))
    yield "fewer rows than columns", rng.standard_normal((4, 12))
    yield "one column", rng.standard_normal((5, 1))
    yield "zero", np.zeros((5, 12))


@pytest.mark.parametrize("name, rows", list(_spectra()))
def test_solver_equals_a_dense_one(name, rows):
    square = triangle(rows)
    values, found = principal_directions(square, 12)
    expected = np.linalg.svd(square, compute_uv=False)
    real = expected > 1e-13 * max(expected[0], 1e-300)
    assert found.shape[1] == real.sum()
    assert np.allclose(np.sqrt(values)[real], expected[real], rtol=1e-12 if "decades" not in name else 1e-7, atol=0)
    assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-11)
    assert np.allclose(square.T @ square @ found, found * values[: found.shape[1]], atol=1e-12 * max(values[0], 1))


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32).tolist()
    good += [good[0]] * 200
    odd = [None, [None] * 20, [float("nan")] * 20, [1.0] * 19 + [float("inf")]]
    got = whitened_components(_table(spark, good + odd).repartition(20)).toPandas()
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 500 * 16 and set(got.n) == {n}
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = (x - total / n) @ vectors[:, :16] / np.sqrt(values[:16])
    assert np.allclose(wide * np.sign(wide[0]), plain * np.sign(plain[0]), atol=1e-8)
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, total)) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == exact
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, values[:16] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10


def test_nothing_to_whiten(spark):
    assert whitened_components(_table(spark, [])).count() == 0
    assert whitened_components(_table(spark, [None, [1.0, 2.0], [1.0, 2.0]])).count() == 0
