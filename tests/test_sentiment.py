"""Sentiment of single phrases, worked out by hand."""

from __future__ import annotations

import math
import re

import pytest

from staylens.operators.sentiment import score_reviews, score_reviews_in_context

LEXICON = [("good", 2.0), ("bad", -2.0), (":)", 1.0), ("very", 5.0)]

PHRASES = [
    ("good", 2.0), ("Not good.", 2 * -0.74), ("very good", 2.293), ("VERY! bad", -2.293), ("not very good", 2.293 * -0.74),
    ("very not good", 2 * -0.74 - 0.27835), ("slightly good", 2 - 0.293), ("never so very good", (2.293 + 0.27835) * -0.74),
    ("not a b good", 2 * -0.74), ("not a b c good", 2.0), ("isn't good bad", 2 * -0.74 + -2 * -0.74), ("good not", 2.0),
    ("very", 0.0), ("", 0.0), ("   ", 0.0), ("really :)", 1.293), ("hardly\nbad", -2 + 0.293), ("really\tquite good", 2.293 + 0.27835),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, valence double")


def test_negation_and_emphasis(spark, lexicon):
    rows = [(i, 7, text) for i, (text, _) in enumerate(PHRASES)] + [(999, 7, None)]
    reviews = spark.createDataFrame(rows, "id long, listing_id long, comments string")
    got = {r["id"]: r["sentiment"] for r in score_reviews_in_context(reviews, lexicon).collect()}
    assert got.pop(999) is None
    for i, (text, s) in enumerate(PHRASES):
        assert got[i] == pytest.approx(s / math.sqrt(s * s + 15), abs=1e-9), text


def test_plain_reviews_score_as_without_context(spark, lexicon):
    reviews = spark.createDataFrame([(i, 7, t) for i, t in enumerate(["good bad good", "Good!", "none of it", "a :) b", "x"]) if i != 2],
                                    "id long, listing_id long, comments string")
    plain, context = ({r["id"]: r["sentiment"] for r in f(reviews, lexicon).collect()} for f in (score_reviews, score_reviews_in_context))
    assert plain == pytest.approx(context, abs=1e-9)


def test_scoring_in_context_is_compiled(spark, lexicon, capsys):
    reviews = spark.createDataFrame([(1, 7, "not good")], "id long, listing_id long, comments string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        score_reviews_in_context(reviews, lexicon).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods
