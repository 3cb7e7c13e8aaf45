"""Model reports against their stated laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from staylens.plans import pricing as pr


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    """Test rows, and their error when the training side's mean price is predicted."""
    frame = pr.training_frame(pr.tables.listings(spark, data_dir))
    mean = frame.where(~F.col("is_test")).agg(F.avg("label")).first()[0]
    return frame.where("is_test").agg(F.count("*"), F.avg(F.pow(F.col("label") - mean, 2))).first()


def mse(rows, column="prediction"):
    return sum((r["actual"] - r[column]) ** 2 for r in rows) / len(rows)


def test_boosted_model_beats_the_mean(spark, data_dir, baseline):
    rows = pr.boosted_price_model(spark, data_dir).collect()
    assert len(rows) == baseline[0]
    assert mse(rows) <= 0.85 * baseline[1]
