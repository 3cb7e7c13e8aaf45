"""Demand forecasts on the given tables and on made-up reviews."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from staylens.plans.demand import backtest_errors, forecast_demand
from staylens.sources import tables

REVIEW, LISTING = "id long, listing_id long, date string", "id long, neighbourhood_cleansed string"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_better_than_repeating_last_year(spark, folder):
    path = os.path.join(data_root(), folder)
    found = forecast_demand(tables.reviews(spark, path), tables.listings(spark, path))
    tested = backtest_errors(found).first()
    assert 0 < tested["error"] <= 0.9 * tested["error_of_last_year"]


def test_steady_growth_is_carried_on(spark):
    dates = [f"{2018 + year}-{month:02}-05" for year in range(5) for month in range(1, 13) for _ in range((year + 2) * (3 if month == 7 else 1))]
    rows = [(i, 1, date) for i, date in enumerate([*dates, "2023-01-09", "2023-1-1", None])] + [(9999, 77, "2024-01-01")]
    listings = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], LISTING)
    rows = forecast_demand(spark.createDataFrame(rows, REVIEW), listings).collect()
    found = {(r["neighbourhood_cleansed"], str(r["month"])): r for r in rows}
    assert len(found) == len(rows) == 48
    assert found["a", "2022-07-01"]["actual"] == 18 and found["a", "2022-07-01"]["last_year"] == 15
    # 5/4 of the 15 reviews of July 2021; then 6/5 of the 18 of July 2022.
    assert found["a", "2022-07-01"]["forecast"] == pytest.approx(18.75) and found["a", "2023-07-01"]["forecast"] == pytest.approx(21.6)
    assert found["a", "2023-07-01"]["actual"] is None and found["b", "2022-07-01"]["actual"] == 0 == found["b", "2023-12-01"]["forecast"]


def test_no_reviews_give_no_forecast(spark):
    assert forecast_demand(spark.createDataFrame([], REVIEW), spark.createDataFrame([(1, "a")], LISTING)).count() == 0
