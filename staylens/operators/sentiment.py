"""Lexicon sentiment of review comments.

A comment is split on white space and lower-cased; a token matches a lexicon
term when it equals it, or equals it once leading and trailing punctuation is
stripped.  The score is s / sqrt(s^2 + 15) for the sum s of matched valences.

Tokens meet the lexicon in a join, so a lexicon may have any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import SENTIMENT_STRIP, whitespace_tokens

NORMALISER = 15.0


def _compound(s: Column) -> Column:
    return s / F.sqrt(s * s + F.lit(NORMALISER))


def score_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, listing_id, matched, sentiment) for each review row given."""
    tokens = reviews.select("id", "listing_id", F.col("comments").isNull().alias("silent"),
                            F.explode_outer(whitespace_tokens(F.col("comments"))).alias("token"))
    exact = lexicon.select(F.col("term").alias("token"), F.col("valence").alias("exact"))
    stripped = lexicon.select(F.col("term").alias("bare"), F.col("valence").alias("stripped"))
    valence = F.coalesce("exact", "stripped")
    return (tokens.join(exact, "token", "left")
            .withColumn("bare", F.btrim("token", F.lit(SENTIMENT_STRIP))).join(stripped, "bare", "left")
            .groupBy("id", "listing_id", "silent")
            .agg(F.count(valence).alias("matched"), F.coalesce(F.sum(valence), F.lit(0.0)).alias("s"))
            .select("id", "listing_id", F.when(~F.col("silent"), F.col("matched")).cast("int").alias("matched"),
                    F.when(~F.col("silent"), _compound(F.col("s"))).alias("sentiment")))


#: Words that turn, strengthen or weaken the words after them.
NEGATORS = "not never neither nor none nothing without cannot rarely seldom".split()
BOOSTERS = "very really so quite extremely incredibly absolutely totally".split()
DAMPERS = "slightly somewhat almost barely hardly little less".split()
#: Factor of a negator, and what a booster adds at a distance of one, two and three tokens.
NEGATION, EMPHASIS = -0.74, (0.293, 0.27835, 0.2637)


def _effect(token: Column) -> Column:
    """``n``, ``b`` or ``d`` for a negator, booster or damper, and ``-`` for other tokens.

    One lookup instead of a test per word: the JVM doesn't compile very long methods.
    """
    words = [(w, effect) for effect, group in (("n", NEGATORS), ("b", BOOSTERS), ("d", DAMPERS)) for w in group]
    known = F.create_map(*[F.lit(x) for pair in words for x in pair])
    return F.when(token.contains("n't"), "n").otherwise(F.coalesce(known[F.btrim(token, F.lit(SENTIMENT_STRIP))], F.lit("-")))


def _after(effect: Column, push: float) -> Column:
    """The column ``valence`` after the ``effect`` of one token before it."""
    valence = F.col("valence")
    away = F.when(valence >= 0, F.lit(push)).otherwise(F.lit(-push))
    return (F.when(effect == "n", valence * NEGATION).when(effect == "b", valence + away)
            .when(effect == "d", valence - away).otherwise(valence))


def score_reviews_in_context(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, listing_id, sentiment) with negation and emphasis, for each review row given.

    Each token carries the three tokens before it, so tokens can meet the lexicon in
    any order and no review is gathered in one place.  Effects are worked out only
    for tokens that match a term.
    """
    tokens, places = F.col("tokens"), range(1, len(EMPHASIS) + 1)
    read = reviews.select("id", "listing_id", F.col("comments").isNull().alias("silent"),
                          whitespace_tokens(F.col("comments")).alias("tokens"))
    # The arrays are shifted by one token each; rows past the last token match nothing.
    shifted = [F.concat(F.array(*[F.lit("")] * k), tokens).alias(f"before{k}") for k in places]
    words = read.select("id", "listing_id", "silent", F.inline_outer(F.arrays_zip(tokens, *shifted)).alias("token", *[f"before{k}" for k in places]))
    exact = lexicon.select(F.col("term").alias("token"), F.col("valence").alias("exact"))
    stripped = lexicon.select(F.col("term").alias("bare"), F.col("valence").alias("stripped"))
    found = (words.join(exact, "token", "left")
             .withColumn("bare", F.btrim("token", F.lit(SENTIMENT_STRIP))).join(stripped, "bare", "left")
             .withColumn("valence", F.coalesce("exact", "stripped"))
             .withColumn("valence", F.when(F.col("valence").isNotNull() & (_effect(F.col("token")) == "-"), F.col("valence"))))
    for k, push in zip(places, EMPHASIS):
        found = (found.withColumn("effect", F.when(F.col("valence").isNotNull(), _effect(F.col(f"before{k}"))))
                 .withColumn("valence", _after(F.col("effect"), push)))
    return (found.groupBy("id", "listing_id", "silent").agg(F.coalesce(F.sum("valence"), F.lit(0.0)).alias("s"))
            .select("id", "listing_id", F.when(~F.col("silent"), F.round(_compound(F.col("s")), 9)).alias("sentiment")))


def listing_sentiment(scored: DataFrame) -> DataFrame:
    """Per listing: number of scored reviews and their mean sentiment."""
    return (scored.where(F.col("sentiment").isNotNull()).groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("sentiment").alias("mean_sentiment")))
