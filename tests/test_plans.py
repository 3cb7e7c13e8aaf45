"""Physical-plan checks: relational jobs stay in the JVM (no Python UDF
operators) and never plan a Cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import sf_dir
from staylens.plans import activity, leaderboards, listing_values, lookups, profiling, sentiment
from staylens.sources import tables

JOBS = {
    "top_rated": lambda s, d: leaderboards.top_rated(tables.listings(s, d)),
    "most_loved": lambda s, d: leaderboards.most_loved(tables.listings(s, d), tables.reviews(s, d)),
    "superhosts_by_host": lambda s, d: leaderboards.superhosts_by_host(tables.listings(s, d)),
    "parsed_values": listing_values.parsed_listing_values,
    "fill_cascade": listing_values.fill_missing_prices_cascade,
    "reviews_with_listings": lookups.reviews_with_listings,
    "market_summary": lookups.neighbourhood_market_summary,
    "price_means": lookups.price_mean_by_group,
    "correlations": profiling.correlation_matrix,
    "cap_outliers": profiling.cap_outliers,
    "review_sentiment": sentiment.review_sentiment,
    "host_portfolios": activity.host_portfolio_summary,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_jvm_without_cartesian_products(spark, name):
    plan = _plan(JOBS[name](spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(sentiment.review_sentiment(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<listing_id:bigint,id:bigint,comments:string>" in plan
