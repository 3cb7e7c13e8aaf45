"""Hand-built rows for the decisions at the edges: bin edges, fences, fills,
parsers and groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.functions import listing_attrs as la
from staylens.functions.parse import parse_money, tenure_years
from staylens.operators import outliers
from staylens.operators import profile as prof
from staylens.operators.sentiment import score_reviews
from staylens.plans.ingest import read_csv, write_csv


def _one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, v {dtype}")


def test_price_range_edges(spark):
    df = _one_col(spark, [0.0, 50.0, 50.01, 500.0, 501.0, None])
    got = [r[0] for r in df.orderBy("id").select(la.price_range("v")).collect()]
    assert got == [None, "Very Low", "Low", "High", "Very High", None]


def test_money_parsing(spark):
    df = _one_col(spark, ["$1,250.00", "$0.00", None, "abc", "NaN", "inf", "$12d", "$ 7", "-3.5"], "string")
    got = [r[0] for r in df.orderBy("id").select(parse_money("v")).collect()]
    assert got == [1250.0, 0.0, None, None, None, None, None, None, -3.5]


def test_tenure_uses_floor(spark):
    df = spark.createDataFrame([("2023-07-02",), ("2023-07-01",), ("2024-07-01",)], "d string")
    got = [r[0] for r in df.select(tenure_years(F.col("d").cast("date"), "2024-06-30")).collect()]
    assert got == [0, 1, -1]


def test_fence_example(spark):
    df = _one_col(spark, [float(v) for v in range(20)] + [1000.0, None])
    f = outliers.fences(df, ["v"]).first()
    assert (f["q15"], f["q85"], f["low"], f["up"]) == pytest.approx((3.0, 17.0, -18.0, 38.0))
    capped = {r["id"]: r["capped"] for r in outliers.cap(df, ["v"], outliers.fences(df, ["v"])).collect()}
    assert capped[20] == pytest.approx(38.0) and capped[21] is None


def test_bathroom_rules(spark):
    df = _one_col(spark, ["1.5 shared baths", "10 baths", "Half-bath", None], "string")
    rows = df.orderBy("id").select(la.bathrooms_by_digits("v"), la.bathrooms_by_words("v")).collect()
    assert [tuple(r) for r in rows] == [(1.5, 1.5), (0.0, 10.0), (0.0, 0.5), (None, None)]


def test_property_groups(spark):
    df = _one_col(spark, ["Entire loft", "Private room in boat", "Houseboat", "Boat"], "string")
    rows = df.orderBy("id").select(la.property_group("v"), la.property_group("v", boats_apart=True)).collect()
    assert [tuple(r) for r in rows] == [("Entire Units", "Entire Units"), ("Private Rooms", "Private Rooms"),
                                        ("Other", "Other"), ("Other", "Unknown")]


def test_amenity_phrases_are_substrings(spark):
    df = _one_col(spark, ['["Kitchenette"]', '["Outdoor kitchen"]', None], "string")
    got = [r[0] for r in df.orderBy("id").select(la.amenity_flag("Kitchen", "v")).collect()]
    assert got == [True, False, False]


def test_histogram_of_equal_values(spark):
    df = _one_col(spark, [5.0, 5.0, 5.0])
    rows = prof.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [3, 0, 0, 0]
    assert all(r["lower"] == 5.0 and r["upper"] == 5.0 for r in rows)


def test_csv_keeps_empty_text_null_and_the_null_mark_apart(spark, tmp_path):
    texts = ["", None, r"\N", r"\\N", " a\nb ", 'say "hi", you', '""', "\\"]
    df = _one_col(spark, texts, "string").withColumn("d", F.lit(None).cast("double"))
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).orderBy("id").collect()
    assert [r["v"] for r in back] == texts
    assert all(r["d"] is None for r in back)


def test_sentiment_with_thousands_of_terms(spark):
    lexicon = spark.range(5000).selectExpr("concat('word', id) AS term", "double(id % 5) AS valence")
    reviews = spark.createDataFrame([(1, 7, "Word4, word9 nothing"), (2, 7, None), (3, 7, "")], "id long, listing_id long, comments string")
    got = {r["id"]: (r["matched"], r["sentiment"]) for r in score_reviews(reviews, lexicon).collect()}
    assert got[1][0] == 2 and got[1][1] == pytest.approx(8 / (8 * 8 + 15) ** 0.5)
    assert got[2] == (None, None) and got[3] == (0, 0.0)
