"""Jobs whose output is approximate, random or learned: checked against exact
versions, brute force and their stated laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import rows_of, run_sql
from staylens.operators import sentiment as st
from staylens.plans import listing_values as lv
from staylens.plans import lookups as lk
from staylens.plans import profiling as pf
from staylens.plans import sentiment as se
from staylens.sources import tables
from staylens.sources.store import read_published
from staylens.streaming import reviews as sr


def test_sentiment_takes_a_lexicon_of_any_size(spark, data_dir):
    reviews = tables.reviews(spark, data_dir)
    lexicon = tables.lexicon(spark, data_dir)
    unused = spark.range(5000).selectExpr("concat('unused', id) AS term", "1D AS valence")
    small = rows_of(st.score_reviews(reviews, lexicon))
    large = {r["id"]: r for r in rows_of(st.score_reviews(reviews, lexicon.unionByName(unused)))}
    assert len(small) == len(large) and all(large[r["id"]] == pytest.approx(r) for r in small)


def test_sentiment_edge_rows(spark):
    # Comments made up for the test: case, punctuation, emoticons and blanks.
    reviews = spark.createDataFrame(
        [(1, 10, "GREAT stay!!"), (2, 10, ":) not bad"), (3, 11, ""), (4, 11, None), (5, 12, "  \n ")],
        "id long, listing_id long, comments string")
    lexicon = spark.createDataFrame([("great", 3.1), (":)", 2.0), ("not", -1.0), ("bad", -2.5)],
                                    "term string, valence double")
    got = {r["id"]: r for r in rows_of(st.score_reviews(reviews, lexicon))}
    assert got[1]["matched"] == 1 and got[1]["sentiment"] == pytest.approx(3.1 / np.sqrt(3.1 ** 2 + 15))
    s = 2.0 - 1.0 - 2.5
    assert got[2]["matched"] == 3 and got[2]["sentiment"] == pytest.approx(s / np.sqrt(s * s + 15))
    assert got[3]["matched"] == 0 and got[3]["sentiment"] == 0
    assert got[4]["matched"] is None and got[4]["sentiment"] is None
    assert got[5]["sentiment"] == 0


def test_random_showcase(spark, data_dir):
    a = rows_of(lk.random_priced_listings(spark, data_dir, n=5, seed=7))
    b = rows_of(lk.random_priced_listings(spark, data_dir, n=5, seed=7))
    assert sorted(r["id"] for r in a) == sorted(r["id"] for r in b)
    assert len({r["id"] for r in a}) == 5
    filled = {r["id"]: r["price_filled"] for r in rows_of(lv.fill_price_by_neighbourhood(spark, data_dir))}
    for r in a:
        assert r["price"] == pytest.approx(filled[r["id"]])
    everything = rows_of(lk.random_priced_listings(spark, data_dir, n=10_000, seed=7))
    assert len(everything) == tables.listings(spark, data_dir).count()


def test_approximate_profiles_within_bounds(spark, data_dir):
    exact = {(r["column"]): r["distinct"] for r in rows_of(pf.distinct_value_counts(spark, data_dir))}
    approx = {r["column"]: r["approx_distinct"] for r in rows_of(pf.distinct_value_counts_approx(spark, data_dir))
              if r["table"] == "listings"}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c
    listings = tables.listings_as_stored(spark, data_dir).toPandas()
    for r in rows_of(pf.numeric_summary_approx(spark, data_dir)):
        if r["table"] != "listings" or r["n"] == 0:
            continue
        v = np.sort(listings[r["column"]].dropna().to_numpy(float))
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (len(v) - 1))) <= 0.01 * len(v) + 1


def test_approximate_fences_follow_their_quantiles(spark, data_dir):
    for r in rows_of(pf.outlier_fences_approx(spark, data_dir)):
        rng = r["q85"] - r["q15"]
        assert r["low"] == pytest.approx(r["q15"] - 1.5 * rng)
        assert r["up"] == pytest.approx(r["q85"] + 1.5 * rng)


def test_stream_restart_gives_the_same_table(spark, data_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(scratch, "feed", "reviews.parquet")
    os.makedirs(src)
    table = pq.read_table(os.path.join(data_dir, "reviews.parquet"))
    parts = 4
    step = (table.num_rows + parts - 1) // parts
    pq.write_table(table.slice(0, step), os.path.join(src, "part-0.parquet"))
    pq.write_table(table.slice(step, step), os.path.join(src, "part-1.parquet"))
    feed = os.path.dirname(src)
    first = rows_of(sr.listing_review_counts_stream(spark, feed, max_files=1))
    for i in range(2, parts):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
    resumed = {r["listing_id"]: r for r in rows_of(sr.listing_review_counts_stream(spark, feed, max_files=1))}
    ingested = rows_of(sr.reviews_stream_ingest(spark, feed, max_files=1))
    assert first
    whole = run_sql(data_dir, sr.LISTING_REVIEW_COUNTS_STREAM_SQL)
    assert len(resumed) == len(whole)
    for rec in whole.to_dict("records"):
        assert resumed[rec["listing_id"]]["reviews"] == rec["reviews"]
    assert len(ingested) == len({r["id"] for r in ingested})


def test_best_commented_uses_review_scores(spark, data_dir):
    top = rows_of(se.best_commented_listings(spark, data_dir))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    means = [round(r["mean_sentiment"], 9) for r in top]
    assert means == sorted(means, reverse=True)


def test_publishing_keeps_versions_and_reads_the_latest(spark):
    from staylens.sources.store import publish_table, publish_together
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    publish_table(spark, first, "checks", "board")
    publish_together(spark, {"board": second, "other": first}, "checks")
    latest = sorted(r["k"] for r in read_published(spark, "checks", "board").collect())
    assert latest == [2, 3]
    assert [r["k"] for r in read_published(spark, "checks", "other").collect()] == [1]
