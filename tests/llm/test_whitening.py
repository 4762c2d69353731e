"""Whitened vectors against dense eigenvectors."""

import numpy as np
import pytest

from revlens.llm.whitening import leading_eigenvectors, minres, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 40), 1 / np.arange(1, 30), [3, 3, 2, 2, *np.ones(20)], [5, 4], [1, *np.zeros(20)], np.ones(9)])
def test_eigenvectors_have_double_precision(spectrum):
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))
    a = q @ np.diag(spectrum) @ q.T
    values, vectors = leading_eigenvectors(lambda u: a @ u, len(spectrum), 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=0, atol=1e-13)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_minres_solves_indefinite_systems_side_by_side():
    rng = np.random.default_rng(2)
    systems = [np.diag(rng.uniform(1, 3, 12) * rng.choice([-1, 1], 12)) for _ in range(3)]
    b = rng.standard_normal((12, 3))
    b[:, 2] = 0
    x = minres(lambda v: np.column_stack([a @ c for a, c in zip(systems, v.T)]), b, 30, 1e-13)
    assert np.allclose(np.column_stack([a @ c for a, c in zip(systems, x.T)]), b, atol=1e-10)


def test_components_equal_dense_ones(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 12)) * np.linspace(1, 3, 12)).astype(np.float32).tolist()
    bad = [None, [None] * 12, [float("nan"), *[0.0] * 11], [float("inf"), *[0.0] * 11]]
    vectors = good + bad + good[:40] + [good[0]] * 100  # repeated rows weigh nothing
    rows = whitened_components(table(spark, vectors)).collect()
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in enumerate(vectors) if v in good}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in sorted(x) for c in (1, 2, 3, 4)]
    for c in (1, 2, 3, 4):
        mine = [r for r in rows if r.component == c]
        want = np.array([(x[r.vec_id] - sums / n) @ axes[:, -c] for r in mine]) / np.sqrt(values[-c])
        got = np.array([r.whitened for r in mine])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert all(abs(r.explained * values.sum() / values[-c] - 1) < 1e-9 for r in mine)
    assert all(r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-10 for r in rows)


def test_odd_tables(spark):
    assert whitened_components(table(spark, [])).collect() == []
    assert whitened_components(table(spark, [None, [None]])).collect() == []
    same = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.whitened, r.deviation, r.n) for r in same] == [([], 0, 1)] * 3  # no variance, no component
    line = whiten(table(spark, [[0.0], [1.0, 0.0], [2.0, 0.0]])).collect()  # the short one goes on with zeros
    assert sorted(abs(round(r.whitened[0], 9)) for r in line) == [0, 1.224744871, 1.224744871]
    large = whiten(table(spark, [[1e30, 1.0], [-1e30, 2.0], [0.0, 3.0]])).collect()
    assert [r.deviation for r in large if r.vec_id == 0] == [None] and all(len(r.whitened) == 1 for r in large)
