"""Least-squares price models from distributed sufficient statistics.

One aggregate over the data (grouped by fold when cross-validating) yields,
per group, n, sum(x), sum(y), x'x, x'y and y'y.  Every fit -- ordinary least
squares, ridge for any penalty, lasso by coordinate descent, and each
cross-validation fold (the training side of fold f is the total minus f) --
is solved from these p x p statistics, and so are the squared-error metrics.
The data is scanned once however many folds and penalties are tried; only a
(groups x p^2) table reaches the driver.  Absolute errors need the rows, so
they take one more pass with the fitted coefficients as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Stats:
    """Sufficient statistics of one group of rows."""
    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def __add__(self, o: "Stats") -> "Stats":
        return Stats(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.xx + o.xx,
                     self.xy + o.xy, self.yy + o.yy)

    def __sub__(self, o: "Stats") -> "Stats":
        return Stats(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.xx - o.xx,
                     self.xy - o.xy, self.yy - o.yy)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        mx = self.sx / self.n
        my = self.sy / self.n
        g = self.xx - self.n * np.outer(mx, mx)
        r = self.xy - self.n * mx * my
        return g, r, mx, my

    def sse(self, coef: np.ndarray, intercept: float) -> float:
        """Sum of squared errors of y - intercept - x.coef over the group."""
        b = coef
        c = intercept
        val = (self.yy - 2 * c * self.sy - 2 * b @ self.xy + self.n * c * c
               + 2 * c * (b @ self.sx) + b @ self.xx @ b)
        return float(max(val, 0.0))

    def sst(self) -> float:
        return float(max(self.yy - self.sy * self.sy / self.n, 0.0))


WIDE = 16


def stats_by(df: DataFrame, features: list[str], label: str, group: Column | None = None) -> dict:
    """Sufficient statistics per group value (one pass over the data).

    Up to ``WIDE`` features this is one SQL aggregate.  Beyond that the
    p(p+1)/2 cross-product sums make a very wide aggregate, so each task
    instead folds its rows into per-group NumPy partial sums (one row per
    group per task) and a grouped sum combines the partials.
    """
    if len(features) > WIDE:
        return _stats_by_partials(df, features, label, group)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(xi).alias(f"sx{i}") for i, xi in enumerate(x)]
    aggs += [F.sum(xi * y).alias(f"xy{i}") for i, xi in enumerate(x)]
    p = len(features)
    aggs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    grouped = df.groupBy(group.alias("g")) if group is not None else df.groupBy(F.lit(0).alias("g"))
    out = {}
    for r in grouped.agg(*aggs).collect():
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"]
        out[r["g"]] = Stats(float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], dtype=float),
                            float(r["sy"]), xx, np.array([r[f"xy{i}"] for i in range(p)], dtype=float),
                            float(r["yy"]))
    return out


def total(stats: dict) -> Stats:
    groups = list(stats.values())
    acc = groups[0]
    for s in groups[1:]:
        acc = acc + s
    return acc


def fit_ridge(s: Stats, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    """Minimise sum (y - c - x.b)^2 + alpha |b|^2 (intercept not penalised).

    alpha = 0 is ordinary least squares; a singular system falls back to the
    minimum-norm solution.
    """
    g, r, mx, my = s.centred()
    a = g + alpha * np.eye(len(r))
    try:
        b = np.linalg.solve(a, r)
    except np.linalg.LinAlgError:
        b = np.linalg.lstsq(a, r, rcond=None)[0]
    return b, float(my - mx @ b)


def fit_lasso(s: Stats, alpha: float = 1.0, tol: float = 1e-13, max_sweeps: int = 200000
              ) -> tuple[np.ndarray, float]:
    """Minimise (1/2n) sum (y - c - x.b)^2 + alpha |b|_1 by cyclic coordinate
    descent on the centred Gram matrix (covariance updates)."""
    g, r, mx, my = s.centred()
    n = s.n
    p = len(r)
    b = np.zeros(p)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = r[j] - g[j] @ b + g[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - n * alpha, 0.0) / g[j, j]
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta <= tol * max(1.0, np.abs(b).max()):
            break
    return b, float(my - mx @ b)


def lasso_objective(s: Stats, coef: np.ndarray, intercept: float, alpha: float) -> float:
    return s.sse(coef, intercept) / (2 * s.n) + alpha * float(np.abs(coef).sum())


def prediction(features: list[str], coef: np.ndarray, intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for f, b in zip(features, coef):
        expr = expr + F.col(f).cast("double") * F.lit(float(b))
    return expr


def coefficient_rows(spark, features: list[str], coef: np.ndarray, intercept: float) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(f, float(b)) for f, b in zip(features, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def metrics(df: DataFrame, label: str, pred: Column) -> DataFrame:
    """rows, mse, rmse, mae and r2 of ``pred`` against ``label`` in one pass."""
    y = F.col(label).cast("double")
    e = y - pred
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"),
                 F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("sse"),
                 (F.count(F.lit(1)) * F.var_pop(y)).alias("sst"))
    return agg.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def fold_of(key: str, folds: int) -> Column:
    """Non-negative key modulo folds."""
    return F.pmod(F.col(key), F.lit(folds)).cast("int")


def cross_validate(stats: dict, folds: list, alpha: float = 0.0) -> list[dict]:
    """Per-fold train/test MSE and R^2 of ridge(alpha) from fold statistics."""
    everything = total(stats)
    out = []
    for f in folds:
        test = stats.get(f)
        if test is None:
            continue
        train = everything - test
        coef, c = fit_ridge(train, alpha)
        tr_sse, te_sse = train.sse(coef, c), test.sse(coef, c)
        out.append({
            "fold": int(f), "test_rows": int(test.n),
            "train_mse": tr_sse / train.n, "test_mse": te_sse / test.n,
            "train_r2": 1 - tr_sse / train.sst() if train.sst() > 0 else None,
            "test_r2": 1 - te_sse / test.sst() if test.sst() > 0 else None,
        })
    return out


def _stats_by_partials(df: DataFrame, features: list[str], label: str, group: Column | None) -> dict:
    import pandas as pd

    p = len(features)
    g = group.alias("g") if group is not None else F.lit(0).alias("g")
    rows = df.select(g, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y"))
    xcols = [f"x{i}" for i in range(p)]
    schema = "g int, n double, sy double, yy double, sx array<double>, xy array<double>, xx array<double>"

    def partial(batches):
        acc = {}
        for pdf in batches:
            for key, part in pdf.groupby("g"):
                x = part[xcols].to_numpy(float)
                y = part["y"].to_numpy(float)
                cur = (len(y), y.sum(), y @ y, x.sum(0), x.T @ y, x.T @ x)
                if key in acc:
                    acc[key] = tuple(a + b for a, b in zip(acc[key], cur))
                else:
                    acc[key] = cur
        for key, (n, sy, yy, sx, xy, xx) in acc.items():
            yield pd.DataFrame({"g": [int(key)], "n": [float(n)], "sy": [sy], "yy": [yy],
                                "sx": [sx.tolist()], "xy": [xy.tolist()], "xx": [xx.ravel().tolist()]})

    def combine(pdf):
        return pd.DataFrame({
            "g": [int(pdf["g"].iloc[0])], "n": [pdf["n"].sum()], "sy": [pdf["sy"].sum()],
            "yy": [pdf["yy"].sum()],
            "sx": [np.sum(np.stack(pdf["sx"].to_numpy()), 0).tolist()],
            "xy": [np.sum(np.stack(pdf["xy"].to_numpy()), 0).tolist()],
            "xx": [np.sum(np.stack(pdf["xx"].to_numpy()), 0).tolist()]})

    summed = rows.mapInPandas(partial, schema).groupBy("g").applyInPandas(combine, schema)
    out = {}
    for r in summed.collect():
        out[r["g"]] = Stats(r["n"], np.array(r["sx"]), r["sy"], np.array(r["xx"]).reshape(p, p),
                            np.array(r["xy"]), r["yy"])
    return out
