"""Price models: linear fits and their validation, nearest neighbours, trees,
ensembles, scoring of quote requests and model storage.

Linear models use five numeric attributes and are solved from distributed
sufficient statistics (see ``operators.linear``).  Tree models use the 19
quote attributes through a saved Spark ML pipeline (see ``operators.models``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_money
from ..operators import knn as knn_op
from ..operators import linear as lin
from ..operators import models as md
from ..operators.outliers import fences
from ..session import run_path, sized
from ..sources.store import latest_model_path, save_model
from ..sources import tables
from .listing_values import LISTINGS_ONCE_SQL, PRICE_SQL

log = logging.getLogger(__name__)

LINEAR_FEATURES = ["accommodates", "bedrooms", "beds", "availability_365", "number_of_reviews"]
RIDGE_ALPHAS = [0.1, 1.0, 10.0, 100.0]


# ---------------------------------------------------------------- linear family

def linear_rows(listings: DataFrame) -> DataFrame:
    """Priced listings with all five linear features present."""
    df = listings.select("id", parse_money("price").alias("price"),
                         *[F.col(c).cast("double").alias(c) for c in LINEAR_FEATURES])
    cond = F.col("price") > 0
    for c in LINEAR_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_rows(tables.listings(spark, data_dir))


def _whole_stats(spark: SparkSession, data_dir: str) -> lin.Stats:
    return lin.total(lin.stats_by(_rows(spark, data_dir), LINEAR_FEATURES, "price"))


def linear_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of price on the five attributes."""
    coef, c = lin.fit_ridge(_whole_stats(spark, data_dir), 0.0)
    return lin.coefficient_rows(spark, LINEAR_FEATURES, coef, c)


def ridge_price_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """L2-penalised least squares (features unscaled, intercept free)."""
    coef, c = lin.fit_ridge(_whole_stats(spark, data_dir), alpha)
    return lin.coefficient_rows(spark, LINEAR_FEATURES, coef, c)


def lasso_price_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1-penalised least squares by coordinate descent."""
    coef, c = lin.fit_lasso(_whole_stats(spark, data_dir), alpha)
    return lin.coefficient_rows(spark, LINEAR_FEATURES, coef, c)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MSE, RMSE, MAE and R^2 of the least-squares model."""
    rows = _rows(spark, data_dir)
    coef, c = lin.fit_ridge(lin.total(lin.stats_by(rows, LINEAR_FEATURES, "price")), 0.0)
    return lin.metrics(rows, "price", lin.prediction(LINEAR_FEATURES, coef, c))


def cv_folds(spark: SparkSession, data_dir: str, folds: int = 10, alpha: float = 0.0) -> DataFrame:
    rows = _rows(spark, data_dir)
    stats = lin.stats_by(rows, LINEAR_FEATURES, "price", lin.fold_of("id", folds))
    out = lin.cross_validate(stats, list(range(folds)), alpha)
    return spark.createDataFrame(
        out, "fold int, test_rows bigint, train_mse double, test_mse double, train_r2 double, "
             "test_r2 double")


def cv_fold_metrics(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Ten-fold train and test MSE and R^2 of least squares (fold = id mod 10)."""
    return cv_folds(spark, data_dir, folds)


def cv_rmse_summary(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Both RMSE averages (root of mean, mean of roots) over the folds."""
    f = cv_folds(spark, data_dir, folds)
    return f.agg(F.sqrt(F.avg("test_mse")).alias("rmse_root_of_mean_test"),
                 F.avg(F.sqrt("test_mse")).alias("rmse_mean_of_roots_test"),
                 F.sqrt(F.avg("train_mse")).alias("rmse_root_of_mean_train"),
                 F.avg(F.sqrt("train_mse")).alias("rmse_mean_of_roots_train"),
                 F.avg("test_r2").alias("mean_test_r2"), F.avg("train_r2").alias("mean_train_r2"))


def ridge_grid_search(spark: SparkSession, data_dir: str, alphas: list[float] | None = None,
                      folds: int = 5) -> DataFrame:
    """Ridge penalty chosen by five-fold mean test MSE (ties to smaller alpha).

    All penalties and folds are solved from one pass of fold statistics.
    """
    alphas = sorted(alphas or RIDGE_ALPHAS)
    stats = lin.stats_by(_rows(spark, data_dir), LINEAR_FEATURES, "price", lin.fold_of("id", folds))
    means = []
    for a in alphas:
        per_fold = lin.cross_validate(stats, list(range(folds)), a)
        means.append(sum(r["test_mse"] for r in per_fold) / len(per_fold))
    best = min(range(len(alphas)), key=lambda i: (means[i], alphas[i]))
    return spark.createDataFrame([(float(a), float(m), i == best) for i, (a, m) in enumerate(zip(alphas, means))],
                                 "alpha double, mean_mse double, chosen boolean")


def knn_price_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Price of each test listing (id mod 5 = 0) as the mean of its five
    nearest training listings on standardised attributes."""
    rows = _rows(spark, data_dir)
    is_test = lin.fold_of("id", 5) == 0
    train, test = rows.where(~is_test), rows.where(is_test)
    train_z, test_z = knn_op.standardise_by(train, [train, test], LINEAR_FEATURES)
    pred = knn_op.knn_regress(train_z, test_z, LINEAR_FEATURES, "price", k)
    return test.select("id", F.col("price").alias("actual")).join(pred, "id")


_LINEAR_ROWS_SQL = f"""
  m AS (SELECT id, {PRICE_SQL} AS price, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in LINEAR_FEATURES)}
        FROM ({LISTINGS_ONCE_SQL})),
  r AS (SELECT * FROM m WHERE price > 0 AND {' AND '.join(f'{c} IS NOT NULL' for c in LINEAR_FEATURES)})"""

KNN_PRICE_REGRESSION_SQL = f"""
WITH {_LINEAR_ROWS_SQL},
tr AS (SELECT * FROM r WHERE id % 5 <> 0), te AS (SELECT * FROM r WHERE id % 5 = 0),
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in LINEAR_FEATURES)} FROM tr),
ztr AS (SELECT id, price, {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}' for c in LINEAR_FEATURES)} FROM tr, s),
zte AS (SELECT id, price, {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}' for c in LINEAR_FEATURES)} FROM te, s),
d AS (SELECT zte.id, zte.price AS actual, ztr.id AS tid, ztr.price AS y,
             {' + '.join(f'(zte.{c} - ztr.{c}) * (zte.{c} - ztr.{c})' for c in LINEAR_FEATURES)} AS d2
      FROM zte CROSS JOIN ztr),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d2, tid) AS rn FROM d)
SELECT id, any_value(actual) AS actual, avg(y) AS prediction FROM k WHERE rn <= 5 GROUP BY id
"""


# ---------------------------------------------------------------- holdout and tree models

def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Training/test side of every priced listing, by a seeded hash of its id."""
    rows = tables.listings(spark, data_dir).where(parse_money("price") > 0)
    return rows.select("id", md.holdout(rows, test_fraction, seed).alias("is_test"))


def training_frame(listings: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Priced listings as model inputs with ``label`` (price capped at its
    upper outlier fence) and ``is_test``; materialised once for the fits."""
    feats = md.listing_features(listings)
    up = fences(feats, ["price"]).select(F.col("up").alias("price_up"))
    rows = (feats.where(F.col("price") > 0).crossJoin(F.broadcast(up))
            .withColumn("label", F.least(F.col("price"), F.col("price_up")))
            .withColumn("is_test", md.holdout(feats, test_fraction, seed))
            .drop("price_up"))
    return sized(rows)


def forest(trees: int = 100, seed: int = 42, max_depth: int = 12,
           min_leaf: int = 10) -> RandomForestRegressor:
    """Random forest in which every split may use every feature; leaves keep
    at least ``min_leaf`` listings so single noisy prices are not memorised."""
    return RandomForestRegressor(numTrees=trees, featureSubsetStrategy="all", maxDepth=max_depth,
                                 minInstancesPerNode=min_leaf, seed=seed, subsamplingRate=1.0,
                                 bootstrap=True)


def boosted(trees: int = 100, rate: float = 0.1, depth: int = 6, column_share: float = 1.0,
            seed: int = 42, max_bins: int = 32, loss: str = "absolute",
            min_leaf: int = 10) -> GBTRegressor:
    """Gradient-boosted trees.  Absolute-error boosting (each tree fits the
    sign of the residual) is the default: nightly prices carry heavy noise and
    outliers, and on held-out listings it beats squared-error boosting."""
    share = "all" if column_share >= 1.0 else str(column_share)
    return GBTRegressor(maxIter=trees, stepSize=rate, maxDepth=depth, seed=seed, maxBins=max_bins,
                        featureSubsetStrategy=share, lossType=loss, minInstancesPerNode=min_leaf,
                        checkpointInterval=25)


@dataclass
class FittedPrice:
    model: PipelineModel
    predictions: DataFrame
    metrics: dict


def fit_and_score(frame: DataFrame, regressor) -> FittedPrice:
    train = frame.where(~F.col("is_test"))
    test = frame.where(F.col("is_test"))
    model = md.fit_price_pipeline(train, regressor)
    pred = md.scored(model, test, ["id", F.col("label").alias("actual")])
    metrics = md.error_metrics(pred)
    return FittedPrice(model, pred, metrics)


def _report(name: str, fitted: FittedPrice) -> None:
    m = fitted.metrics
    log.info("%s test: mse %.4f mae %.4f r2 %s", name, m["mse"], m["mae"], m["r2"])


def train_forest(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> FittedPrice:
    frame = training_frame(tables.listings(spark, data_dir), seed=seed)
    fitted = fit_and_score(frame, forest(trees, seed))
    _report("forest", fitted)
    save_model(spark, fitted.model, "models", "price_forest")
    return fitted


def forest_price_model(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Held-out predictions of a 100-tree random forest; the model is saved
    with its preprocessing and the test metrics are logged."""
    return train_forest(spark, data_dir, trees, seed).predictions


def boosted_price_model(spark: SparkSession, data_dir: str, trees: int = 100, rate: float = 0.1,
                        depth: int = 6, seed: int = 42) -> DataFrame:
    """Held-out predictions of a gradient-boosted tree model."""
    frame = training_frame(tables.listings(spark, data_dir), seed=seed)
    fitted = fit_and_score(frame, boosted(trees, rate, depth, seed=seed))
    _report("boosted", fitted)
    return fitted.predictions


def feature_importance(spark: SparkSession, data_dir: str, num: int = 10) -> DataFrame:
    """The forest's most important features, largest first (ties by name)."""
    fitted = train_forest(spark, data_dir)
    ranked = sorted(md.importances(fitted.model), key=lambda t: (-t[1], t[0]))[:num]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested nightly price for every quote request from the saved model."""
    train_forest(spark, data_dir)
    model = PipelineModel.load(latest_model_path(spark, "models", "price_forest"))
    requests = md.request_features(tables.quote_requests(spark, data_dir))
    return md.scored(model, requests, ["request_id"]).withColumnRenamed("prediction", "suggested_price")


def price_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes from the model in memory and from its stored copy read back in
    a fresh session; they must agree."""
    fitted = train_forest(spark, data_dir)
    requests = md.request_features(tables.quote_requests(spark, data_dir))
    before = md.scored(fitted.model, requests, ["request_id"]).withColumnRenamed("prediction", "before")
    fresh = spark.newSession()
    reloaded = PipelineModel.load(latest_model_path(fresh, "models", "price_forest"))
    fresh_requests = md.request_features(tables.quote_requests(fresh, data_dir))
    after_path = run_path(spark, "models", "price_forest_quotes")
    (md.scored(reloaded, fresh_requests, ["request_id"]).withColumnRenamed("prediction", "after")
     .write.parquet(after_path))
    return before.join(spark.read.parquet(after_path), "request_id")
