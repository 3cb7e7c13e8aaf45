"""Whitening against NumPy's own eigensolver, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.llm.contour import count_above, largest_eigenpairs, tridiagonal
from staylens.llm.whitening import whiten


def spectrum(values, seed=0):
    """A symmetric matrix with the given eigenvalues."""
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), np.exp(-np.arange(50.0)), [5.0] * 20, [9, 9, 9, 4, 4, 1, 1, 1, 1, 1, 0, 0], [3.0], [2.0, 0.0],
    [1 + 1e-9 * k for k in range(30)], [0.0, 0.0],
])
def test_eigenpairs_match_a_dense_solver(values):
    matrix = spectrum(np.array(values, float))
    found, vectors = largest_eigenpairs(matrix, 16)
    want = np.sort(values)[::-1][:16]
    want = want[want > len(values) * 1e-13 * np.sum(values)]
    assert len(found) >= len(want)
    assert np.allclose(found[:len(want)], want, rtol=1e-10, atol=1e-13 * np.sum(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(np.sum(values), 1))


def test_counts_of_eigenvalues_above_a_shift():
    values = np.array([7.0, 7.0, 3.0, 1.0, -2.0])
    parts = tridiagonal(spectrum(values, 3))
    for shift in (-3, 0, 2, 5, 8):
        assert count_above(*parts, shift) == (values > shift).sum()


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    made = [list(map(float, v)) for v in rng.standard_normal((300, 24)) * np.linspace(0.2, 2, 24)]
    odd = [None, [], [float("nan")] * 24, [float("inf")] * 24, [1e30] * 24, [None] + [1.0] * 23, [0.0] * 24, [1.0, 2.0]]
    rows = list(enumerate(made + made[:150] + [made[0]] * 100 + odd))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, x string").repartition(4)
    got = {}
    for r in whiten(table, 16).collect():
        got.setdefault(r["vec_id"], []).append(r)
    kept = {i: v for i, v in rows if v and len(v) == 24 and all(c is not None and abs(c) < 1e9 for c in v)}
    short = rows[-1][0]
    assert set(got) == set(kept) | {short}
    assert len(got[short]) == 16 and all(r["whitened"] is None for r in got[short])
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000 for i, v in kept.items()}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    signs = None
    for i in kept:
        rows_of = sorted(got[i], key=lambda r: r["component"])
        assert [r["component"] for r in rows_of] == list(range(1, 17))
        assert {r["n"] for r in rows_of} == {n}
        assert {r["deviation"] for r in rows_of} == {int(((n * x[i] - sums) ** 2).sum())}
        assert np.allclose([r["explained"] for r in rows_of], values / np.trace(spread), rtol=1e-9)
        assert all(r["identity_error"] < 1e-9 for r in rows_of)
        white = np.array([r["whitened"] for r in rows_of])
        want = (x[i] - sums / n) @ vectors / np.sqrt(values)
        signs = np.sign(white * want) if signs is None else signs
        assert np.allclose(white * signs, want, atol=1e-7)


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert {r["component"] for r in whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).collect()} == {1}
