"""The quality gate on made-up faulty rows."""

from __future__ import annotations

from staylens.plans import quality as qu
from staylens.sources.schemas import LISTINGS_RAW, REVIEWS_RAW
from staylens.sources.store import read_published


def test_every_problem_is_reported(spark, tmp_path):
    base = {"price": "$1,200.00", "host_since": "2020-02-29", "first_review": "2021-01-01", "last_review": "2021-01-01",
            "minimum_nights": 2, "maximum_nights": 2, "review_scores_rating": 5.0}
    faults = [{}, dict.fromkeys(base), {"price": ""}, {"price": "NaN"}, {"price": "1e3"}, {"host_since": "2021-02-29"}, {"last_review": ""},
              {"first_review": "2021-01-02"}, {"minimum_nights": 3}, {"review_scores_rating": 5.01}, {"review_scores_rating": float("nan")},
              {"price": "x", "review_scores_value": -1.0, "minimum_nights": 9}]
    rows = [tuple(({"id": i} | base | fault).get(n) for n in LISTINGS_RAW.names) for i, fault in enumerate(faults)]
    spark.createDataFrame(rows + rows[:3], LISTINGS_RAW).write.parquet(str(tmp_path / "listings.parquet"))
    reviews = [(0, 1, "2024-01-01", 5, "n", "c"), (11, 2, "2024-13-01", 5, "n", "c"), (99, 3, "", 5, "n", "c"), (None, 4, None, 5, None, None)]
    spark.createDataFrame(reviews, REVIEWS_RAW).write.parquet(str(tmp_path / "reviews.parquet"))
    got = sorted(map(tuple, qu.scrape_quality_gate(spark, str(tmp_path)).collect()))
    assert got == sorted([
        *(("listings", i, p) for i, p in [(2, "price"), (3, "price"), (4, "price"), (5, "date"), (6, "date"), (7, "review_order"), (8, "nights"),
                                          (9, "score"), (10, "score"), (11, "price"), (11, "score"), (11, "nights")]),
        ("reviews", 2, "date"), ("reviews", 3, "date"), ("reviews", 3, "unknown_listing")])
    for name, total in (("listings", 12), ("reviews", 4)):
        accepted, rejected = (read_published(spark, kind, name) for kind in ("accepted", "rejected"))
        assert accepted.count() + rejected.count() == total
        assert accepted.join(rejected, "id", "left_semi").count() == 0
