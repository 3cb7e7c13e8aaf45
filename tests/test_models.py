"""Price models checked against closed forms, brute force and stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from staylens.plans import pricing as pr


@pytest.fixture(scope="module")
def model_rows(spark, data_dir):
    df = pr._rows(spark, data_dir).toPandas().sort_values("id")
    x = df[pr.LINEAR_FEATURES].to_numpy(float)
    return df, x, df["price"].to_numpy(float)


def _coef(df):
    d = {r["term"]: r["coefficient"] for r in df.collect()}
    return np.array([d["intercept"]] + [d[f] for f in pr.LINEAR_FEATURES])


def test_linear_fit_is_least_squares(spark, data_dir, model_rows):
    _, x, y = model_rows
    a = np.column_stack([np.ones(len(x)), x])
    ref = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose(_coef(pr.linear_price_fit(spark, data_dir)), ref, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("alpha", [0.0, 1.0, 100.0])
def test_ridge_matches_closed_form(spark, data_dir, model_rows, alpha):
    _, x, y = model_rows
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    ref = np.concatenate([[y.mean() - x.mean(0) @ b], b])
    assert np.allclose(_coef(pr.ridge_price_fit(spark, data_dir, alpha)), ref, rtol=1e-7, atol=1e-9)


def test_lasso_meets_optimality_conditions(spark, data_dir, model_rows):
    _, x, y = model_rows
    alpha = 1.0
    coef = _coef(pr.lasso_price_fit(spark, data_dir, alpha))
    c, b = coef[0], coef[1:]
    r = y - c - x @ b
    grad = x.T @ r / len(y)
    scale = np.abs(x).max(0)
    for j in range(len(b)):
        if abs(b[j]) > 1e-9:
            assert grad[j] == pytest.approx(alpha * np.sign(b[j]), rel=1e-4, abs=1e-6 * scale[j])
        else:
            assert abs(grad[j]) <= alpha * (1 + 1e-6)
    assert abs(r.mean()) < 1e-6 * max(1.0, abs(y).mean())


def test_regression_metrics(spark, data_dir, model_rows):
    _, x, y = model_rows
    a = np.column_stack([np.ones(len(x)), x])
    e = y - a @ np.linalg.lstsq(a, y, rcond=None)[0]
    got = pr.regression_metrics(spark, data_dir).first()
    assert got["rows"] == len(y)
    assert got["mse"] == pytest.approx((e ** 2).mean(), rel=1e-9)
    assert got["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-7)
    assert got["r2"] == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_cv_fold_metrics_match_refits(spark, data_dir, model_rows):
    df, x, y = model_rows
    folds = (df["id"].to_numpy() % 10)
    got = {r["fold"]: r for r in pr.cv_fold_metrics(spark, data_dir).collect()}
    for f in range(10):
        tr, te = folds != f, folds == f
        if not te.any():
            continue
        a = np.column_stack([np.ones(tr.sum()), x[tr]])
        beta = np.linalg.lstsq(a, y[tr], rcond=None)[0]
        pred = lambda m: beta[0] + x[m] @ beta[1:]
        assert got[f]["test_rows"] == te.sum()
        assert got[f]["test_mse"] == pytest.approx(((y[te] - pred(te)) ** 2).mean(), rel=1e-7)
        assert got[f]["train_mse"] == pytest.approx(((y[tr] - pred(tr)) ** 2).mean(), rel=1e-7)
        sst = ((y[te] - y[te].mean()) ** 2).sum()
        assert got[f]["test_r2"] == pytest.approx(1 - ((y[te] - pred(te)) ** 2).sum() / sst, rel=1e-7)


def test_cv_summary_averages(spark, data_dir):
    folds = pr.cv_fold_metrics(spark, data_dir).toPandas()
    got = pr.cv_rmse_summary(spark, data_dir).first()
    assert got["rmse_root_of_mean_test"] == pytest.approx(math.sqrt(folds["test_mse"].mean()), rel=1e-9)
    assert got["rmse_mean_of_roots_test"] == pytest.approx(np.sqrt(folds["test_mse"]).mean(), rel=1e-9)
    assert got["rmse_root_of_mean_train"] == pytest.approx(math.sqrt(folds["train_mse"].mean()), rel=1e-9)
    assert got["mean_test_r2"] == pytest.approx(folds["test_r2"].mean(), rel=1e-9)


def test_ridge_grid_search_picks_one(spark, data_dir, model_rows):
    df, x, y = model_rows
    rows = pr.ridge_grid_search(spark, data_dir).collect()
    assert sum(r["chosen"] for r in rows) == 1
    folds = df["id"].to_numpy() % 5
    for r in rows:
        mses = []
        for f in range(5):
            tr, te = folds != f, folds == f
            xc, yc = x[tr] - x[tr].mean(0), y[tr] - y[tr].mean()
            b = np.linalg.solve(xc.T @ xc + r["alpha"] * np.eye(x.shape[1]), xc.T @ yc)
            c = y[tr].mean() - x[tr].mean(0) @ b
            mses.append(((y[te] - c - x[te] @ b) ** 2).mean())
        assert r["mean_mse"] == pytest.approx(np.mean(mses), rel=1e-7)


def test_holdout_split_is_stable(spark, data_dir):
    a = {r["id"]: r["is_test"] for r in pr.holdout_split(spark, data_dir).collect()}
    b = {r["id"]: r["is_test"] for r in pr.holdout_split(spark, data_dir).repartition(7).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.1 < share < 0.3


@pytest.fixture(scope="module")
def forest_sf01(spark):
    return pr.train_forest(spark, sf_dir("sf0.1"))


def test_forest_beats_training_mean(spark, forest_sf01):
    frame = pr.training_frame(pr.tables.listings(spark, sf_dir("sf0.1")))
    train = frame.where(~F.col("is_test"))
    lo, hi, mean = train.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    pred = forest_sf01.predictions.toPandas()
    baseline = ((pred["actual"] - mean) ** 2).mean()
    assert forest_sf01.metrics["mse"] <= 0.85 * baseline
    assert np.isfinite(pred["prediction"]).all()
    assert (pred["prediction"] >= lo - 1e-9).all() and (pred["prediction"] <= hi + 1e-9).all()


def test_quotes_and_round_trip(spark, data_dir):
    rows = pr.price_model_roundtrip(spark, data_dir).collect()
    assert len(rows) == pr.tables.quote_requests(spark, data_dir).count()
    for r in rows:
        assert math.isfinite(r["before"]) and r["before"] > 0
        assert r["after"] == pytest.approx(r["before"], abs=1e-12)


@pytest.fixture(scope="module")
def uneven_points(spark):
    """Made-up points on few levels, with ties, copies and one extreme value."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 6, 6000), rng.normal(size=6000).round(2), rng.exponential(size=6000).round(2)])
    x[17, 2] = 1e6
    rows = [(i, *map(float, p), float(i % 97)) for i, p in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, a double, b double, c double, y double")
