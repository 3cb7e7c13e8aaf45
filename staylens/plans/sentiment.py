"""Review sentiment and the listings whose reviews read best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sentiment as st
from ..operators.ranking import top_k
from ..sources import tables
from .lookups import REVIEWS_ONCE_SQL


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment in (-1, 1) and matched-token count of every distinct review."""
    return st.score_reviews(tables.reviews(spark, data_dir), tables.lexicon(spark, data_dir))


REVIEW_SENTIMENT_SQL = f"""
WITH r AS ({REVIEWS_ONCE_SQL}),
t AS (SELECT id, unnest(string_split_regex(lower(comments), '[ \\t\\n\\r\\f\\v]+')) AS tok
      FROM r WHERE comments IS NOT NULL),
v AS (SELECT t.id, coalesce(a.valence, b.valence) AS val FROM t
      LEFT JOIN lexicon a ON a.term = t.tok
      LEFT JOIN lexicon b ON b.term = trim(t.tok, '.,!?;:"''()*')
      WHERE t.tok <> ''),
s AS (SELECT id, count(val) AS matched, coalesce(sum(val), 0.0) AS s FROM v GROUP BY id)
SELECT r.id, r.listing_id,
       CAST(CASE WHEN r.comments IS NOT NULL THEN coalesce(s.matched, 0) END AS INTEGER) AS matched,
       CASE WHEN r.comments IS NOT NULL THEN coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15.0) END AS sentiment
FROM r LEFT JOIN s ON s.id = r.id
"""


def review_sentiment_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every distinct review in which "not very good" is no praise."""
    return st.score_reviews_in_context(tables.reviews(spark, data_dir), tables.lexicon(spark, data_dir))


def _step_sql(distance: int) -> str:
    """How the token ``distance`` places before a term changes its valence."""
    push = st.EMPHASIS[distance - 1]
    away = f"CASE WHEN v{distance - 1} >= 0 THEN {push} ELSE -{push} END"
    return (f"CASE e{distance} WHEN 'n' THEN v{distance - 1} * {st.NEGATION} WHEN 'b' THEN v{distance - 1} + {away} "
            f"WHEN 'd' THEN v{distance - 1} - {away} ELSE v{distance - 1} END AS v{distance}")


def _among_sql(words: list[str]) -> str:
    listed = ", ".join(f"'{w}'" for w in words)
    return f"(tok IN ({listed}) OR trim(tok, '.,!?;:\"''()*') IN ({listed}))"


REVIEW_SENTIMENT_IN_CONTEXT_SQL = f"""
WITH r AS ({REVIEWS_ONCE_SQL}),
p AS (SELECT id, list_filter(string_split_regex(lower(comments), '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '') AS toks
      FROM r WHERE comments IS NOT NULL),
t AS (SELECT id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM p),
e AS (SELECT *, CASE WHEN contains(tok, 'n''t') OR {_among_sql(st.NEGATORS)} THEN 'n'
                     WHEN {_among_sql(st.BOOSTERS)} THEN 'b' WHEN {_among_sql(st.DAMPERS)} THEN 'd' END AS e0 FROM t),
w AS (SELECT *, {', '.join(f'lag(e0, {k}) OVER (PARTITION BY id ORDER BY pos) AS e{k}' for k in (1, 2, 3))} FROM e),
v AS (SELECT w.*, coalesce(a.valence, b.valence) AS v0 FROM w
      LEFT JOIN lexicon a ON a.term = w.tok
      LEFT JOIN lexicon b ON b.term = trim(w.tok, '.,!?;:"''()*')
      WHERE e0 IS NULL),
v1 AS (SELECT *, {_step_sql(1)} FROM v), v2 AS (SELECT *, {_step_sql(2)} FROM v1), v3 AS (SELECT *, {_step_sql(3)} FROM v2),
s AS (SELECT id, coalesce(sum(v3), 0.0) AS s FROM v3 GROUP BY id)
SELECT r.id, r.listing_id,
       CASE WHEN r.comments IS NOT NULL THEN round(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15.0), 9) END AS sentiment
FROM r LEFT JOIN s ON s.id = r.id
"""


def best_commented(scored: DataFrame, top_n: int = 10) -> DataFrame:
    per_listing = st.listing_sentiment(scored)
    order = [F.round("mean_sentiment", 9).desc(), F.col("reviews").desc(), F.col("listing_id").asc()]
    return top_k(per_listing, order, top_n).select("rank", "listing_id", "reviews", "mean_sentiment")


def best_commented_listings(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ten listings whose reviews have the highest mean sentiment."""
    return best_commented(review_sentiment(spark, data_dir), top_n)


BEST_COMMENTED_LISTINGS_SQL = f"""
WITH x AS ({REVIEW_SENTIMENT_SQL}),
g AS (SELECT listing_id, count(*) AS reviews, avg(sentiment) AS mean_sentiment
      FROM x WHERE sentiment IS NOT NULL GROUP BY listing_id)
SELECT CAST(row_number() OVER (ORDER BY round(mean_sentiment, 9) DESC, reviews DESC, listing_id) AS INTEGER) AS rank,
       listing_id, reviews, mean_sentiment
FROM g ORDER BY rank LIMIT 10
"""
