"""Exact quantiles against NumPy, with brackets forced to be narrowed several times."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.operators.quantiles import quantiles

SHARES = [0.0, 0.15, 0.25, 0.5, 0.85, 1.0]


@pytest.mark.parametrize("at_once, accuracy", [(100_000, 10_000), (50, 100), (1, 20)])
def test_quantiles_match_numpy(spark, at_once, accuracy):
    rng = np.random.default_rng(2)
    n = 4001
    columns = {"spread": rng.normal(size=n), "ties": rng.integers(0, 5, n).astype(float), "one": np.full(n, 7.0),
               "heavy": np.where(rng.random(n) < 0.4, 3.0, rng.exponential(size=n) * 100)}
    missing = rng.random(n) < 0.3
    rows = [(*(float(v[i]) for v in columns.values()), None if missing[i] else i, None) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns) + ", gaps long, empty double").repartition(6)
    got = quantiles(df, df.columns, SHARES, at_once, accuracy)
    columns["gaps"] = np.flatnonzero(~missing).astype(float)
    for name, values in columns.items():
        assert got[name] == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12), name
    assert not any(got["empty"] or [])


def test_no_rows(spark):
    assert not any(quantiles(spark.createDataFrame([], "a double"), ["a"], SHARES)["a"] or [])
