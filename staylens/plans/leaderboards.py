"""Leaderboards the app reads: best-rated, superhost and most-loved listings.

Each board is a global top-k (``TakeOrderedAndProject``), written as a table
with a ``rank`` column under ``<storage root>/leaderboards``.  Reviews are
never joined row by row to listings for ranking: they are counted per listing
first (partial aggregation absorbs a listing that owns a large share of all
reviews) and only the small per-listing counts meet the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import DEFAULT_AS_OF, parse_date, tenure_years
from ..functions.scores import RATING_WEIGHTS, REVIEW_SCORE_COLUMNS, rating_score
from ..operators.ranking import top_k
from ..sources import tables
from ..sources.store import publish_table, publish_together

LEADERBOARD_DIR = "leaderboards"


# ---------------------------------------------------------------- top rated

def rated_listings(listings: DataFrame) -> DataFrame:
    """Active listings with review columns zero-filled and ``weighted_score``."""
    zero_cols = REVIEW_SCORE_COLUMNS + ["number_of_reviews", "reviews_per_month"]
    return (listings
            .filter(F.col("has_availability") == "t")
            .na.fill(0, subset=zero_cols)
            .withColumn("weighted_score", rating_score(RATING_WEIGHTS)))


def enough_reviews(df: DataFrame, min_reviews: int = 10, min_per_month: float = 0.1) -> DataFrame:
    """Both thresholds strictly exceeded."""
    return df.filter((F.col("number_of_reviews") > min_reviews)
                     & (F.col("reviews_per_month") > min_per_month))


def rating_order(id_col: str = "id"):
    return [F.round("weighted_score", 6).desc(), F.col("number_of_reviews").desc(),
            F.col("reviews_per_month").desc(), F.col(id_col).asc()]


def top_rated(listings: DataFrame, top_n: int = 10, min_reviews: int = 10,
              min_per_month: float = 0.1) -> DataFrame:
    ranked = top_k(enough_reviews(rated_listings(listings), min_reviews, min_per_month),
                   rating_order(), top_n)
    return ranked.select("rank", "id", "name", "listing_url", "weighted_score")


def active() -> F.Column:
    return F.col("has_availability") == "t"


def superhost() -> F.Column:
    return F.col("host_is_superhost") == "t"


def top_rated_listings(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Ten best-rated active listings with enough reviews; writes the board."""
    board = top_rated(tables.listings(spark, data_dir, active()), top_n)
    return publish_table(spark, board, LEADERBOARD_DIR, "top_rated")


_LISTINGS_ONCE_SQL = "SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id) = 1"

_WEIGHTED_SCORE_SQL = " + ".join(
    f"{w!r}::DOUBLE * coalesce({c}, 0)" for c, w in RATING_WEIGHTS.items())

TOP_RATED_LISTINGS_SQL = f"""
WITH l AS ({_LISTINGS_ONCE_SQL}),
s AS (
  SELECT id, name, listing_url,
         {_WEIGHTED_SCORE_SQL} AS weighted_score,
         coalesce(number_of_reviews, 0) AS nor, coalesce(reviews_per_month, 0) AS rpm
  FROM l WHERE has_availability = 't')
SELECT CAST(row_number() OVER (ORDER BY round(weighted_score, 6) DESC, nor DESC, rpm DESC, id) AS INTEGER) AS rank,
       id, name, listing_url, weighted_score
FROM s WHERE nor > 10 AND rpm > 0.1
ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- superhosts

def superhost_listings_board(listings: DataFrame, as_of: str = DEFAULT_AS_OF,
                             top_n: int = 10) -> DataFrame:
    since = parse_date("host_since")
    df = (listings
          .filter(F.col("host_is_superhost") == "t")
          .withColumn("years_as_host", F.coalesce(tenure_years(since, as_of), F.lit(0)).cast("long"))
          .na.fill(0, subset=["number_of_reviews", "review_scores_rating"])
          .na.fill("0", subset=["host_name", "host_about", "host_url", "host_picture_url"]))
    order = [F.col("number_of_reviews").desc(), F.col("review_scores_rating").desc(),
             F.col("id").asc()]
    return top_k(df, order, top_n).select(
        "rank", "id", "host_url", "host_name", "listing_url", "years_as_host",
        "host_picture_url", "host_about", "number_of_reviews", "review_scores_rating")


def top_superhost_listings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           top_n: int = 10) -> DataFrame:
    """Ten superhost listings with the most reviews; a host may hold several places."""
    board = superhost_listings_board(tables.listings(spark, data_dir, superhost()), as_of, top_n)
    return publish_table(spark, board, LEADERBOARD_DIR, "top_superhost")


TOP_SUPERHOST_LISTINGS_SQL = f"""
WITH l AS ({_LISTINGS_ONCE_SQL}),
s AS (
  SELECT id, coalesce(host_url, '0') AS host_url, coalesce(host_name, '0') AS host_name,
         listing_url,
         CAST(coalesce(floor(datediff('day',
              CASE WHEN regexp_full_match(host_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN TRY_CAST(host_since AS DATE) END, DATE '2024-06-30') / 365.0), 0) AS BIGINT)
           AS years_as_host,
         coalesce(host_picture_url, '0') AS host_picture_url,
         coalesce(host_about, '0') AS host_about,
         coalesce(number_of_reviews, 0) AS number_of_reviews,
         coalesce(review_scores_rating, 0) AS review_scores_rating
  FROM l WHERE host_is_superhost = 't')
SELECT CAST(row_number() OVER (ORDER BY number_of_reviews DESC, review_scores_rating DESC, id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
"""


def superhosts_by_host(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Ten superhosts ranked by their best listing, one place per host.

    The best listing per host is found by one hash aggregate (``max`` of an
    ordered struct), so a host owning many listings needs no sort of its
    group; the count of the host's superhost listings comes from the same
    aggregate.
    """
    df = (listings.filter(F.col("host_is_superhost") == "t")
          .na.fill(0, subset=["number_of_reviews", "review_scores_rating"]))
    best = F.max(F.struct(
        F.col("number_of_reviews").alias("nor"), F.col("review_scores_rating").alias("rating"),
        (-F.col("id")).alias("neg_id"), F.col("host_name").alias("host_name")))
    per_host = df.groupBy("host_id").agg(best.alias("b"), F.count(F.lit(1)).alias("listings"))
    flat = per_host.select(
        "host_id", F.col("b.host_name").alias("host_name"), (-F.col("b.neg_id")).alias("id"),
        F.col("b.nor").alias("number_of_reviews"),
        F.col("b.rating").alias("review_scores_rating"), "listings")
    order = [F.col("number_of_reviews").desc(), F.col("review_scores_rating").desc(),
             F.col("id").asc()]
    return top_k(flat, order, top_n).select(
        "rank", "host_id", "host_name", "id", "number_of_reviews", "review_scores_rating",
        "listings")


def superhost_leaderboard_by_host(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return superhosts_by_host(tables.listings(spark, data_dir, superhost()), top_n)


SUPERHOST_LEADERBOARD_BY_HOST_SQL = f"""
WITH l AS ({_LISTINGS_ONCE_SQL}),
s AS (
  SELECT host_id, host_name, id, coalesce(number_of_reviews, 0) AS number_of_reviews,
         coalesce(review_scores_rating, 0) AS review_scores_rating
  FROM l WHERE host_is_superhost = 't'),
b AS (
  SELECT *, row_number() OVER (PARTITION BY host_id
              ORDER BY number_of_reviews DESC, review_scores_rating DESC, id) AS rn,
         count(*) OVER (PARTITION BY host_id) AS listings
  FROM s)
SELECT CAST(row_number() OVER (ORDER BY number_of_reviews DESC, review_scores_rating DESC, id) AS INTEGER) AS rank,
       host_id, host_name, id, number_of_reviews, review_scores_rating, CAST(listings AS BIGINT) AS listings
FROM b WHERE rn = 1 ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- most loved

# Listing columns that must be present for a review pair to be shortlisted.
MOST_LOVED_REQUIRED = [
    "name", "listing_url", "picture_url", "host_id", "host_name", "host_since",
    "neighbourhood_cleansed", "property_type", "room_type", "bedrooms",
    "minimum_nights", "maximum_nights", "availability_30", "availability_365",
    "instant_bookable",
]


def most_loved(listings: DataFrame, reviews: DataFrame, shortlist: int = 1000,
               top_n: int = 21) -> DataFrame:
    """Blend review volume and weighted score over a shortlist of review pairs.

    The shortlist is the first ``shortlist`` (review, listing) pairs in score
    order.  Pairs of one listing are contiguous in that order, so it equals
    taking listings in order while the running count of their complete reviews
    before them is under ``shortlist`` -- computed from per-listing review
    counts without materialising the review-listing join.
    """
    eligible = enough_reviews(rated_listings(
        listings.na.drop(subset=MOST_LOVED_REQUIRED)))
    counts = (reviews.filter(F.col("comments").isNotNull())
              .groupBy("listing_id").agg(F.count(F.lit(1)).alias("pairs")))
    cand = eligible.join(counts, eligible["id"] == counts["listing_id"], "inner")
    order = rating_order("listing_id")
    head = cand.orderBy(*order).limit(shortlist)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    picked = (head.withColumn("before", F.coalesce(F.sum("pairs").over(w), F.lit(0)))
              .filter(F.col("before") < shortlist))
    maxima = picked.agg(F.max("number_of_reviews").alias("max_nor"),
                        F.max("weighted_score").alias("max_ws"))
    blended = picked.crossJoin(F.broadcast(maxima)).withColumn(
        "weighted_value",
        F.lit(0.5) * F.try_divide(F.col("number_of_reviews").cast("double"), F.col("max_nor"))
        + F.lit(0.5) * F.try_divide(F.col("weighted_score"), F.col("max_ws")))
    ranked = top_k(blended, [F.col("weighted_value").desc(), F.col("listing_id").asc()], top_n)
    return ranked.select("rank", "listing_id", "name", "listing_url", "number_of_reviews",
                         "weighted_score", "weighted_value", "picture_url")


def most_loved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 21 listings blending review volume and score; writes the board."""
    board = most_loved(tables.listings(spark, data_dir, active()),
                       tables.reviews(spark, data_dir, F.col("comments").isNotNull()))
    return publish_table(spark, board, LEADERBOARD_DIR, "most_loved")


MOST_LOVED_LISTINGS_SQL = f"""
WITH l AS ({_LISTINGS_ONCE_SQL}),
r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY id) = 1),
p AS (
  SELECT r.id AS review_id, l.id AS listing_id, l.name, l.listing_url, l.picture_url,
         coalesce(l.number_of_reviews, 0) AS number_of_reviews,
         coalesce(l.reviews_per_month, 0) AS rpm,
         {_WEIGHTED_SCORE_SQL.replace('coalesce(', 'coalesce(l.')} AS weighted_score
  FROM r JOIN l ON r.listing_id = l.id
  WHERE r.comments IS NOT NULL
    AND {' AND '.join(f'l.{c} IS NOT NULL' for c in MOST_LOVED_REQUIRED)}
    AND l.has_availability = 't'),
q AS (SELECT * FROM p WHERE number_of_reviews > 10 AND rpm > 0.1
      ORDER BY round(weighted_score, 6) DESC, number_of_reviews DESC, rpm DESC, listing_id, review_id
      LIMIT 1000),
m AS (SELECT max(number_of_reviews) AS mn, max(weighted_score) AS mw FROM q),
d AS (SELECT DISTINCT listing_id, name, listing_url, number_of_reviews, weighted_score, picture_url FROM q),
v AS (SELECT d.*, 0.5 * number_of_reviews / m.mn + 0.5 * weighted_score / m.mw AS weighted_value FROM d, m)
SELECT CAST(row_number() OVER (ORDER BY weighted_value DESC, listing_id) AS INTEGER) AS rank,
       listing_id, name, listing_url, number_of_reviews, weighted_score, weighted_value, picture_url
FROM v ORDER BY rank LIMIT 21
"""


# ---------------------------------------------------------------- publishing

def publish_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three boards together and list their ids by board and rank.

    All three are built and staged before any published board is replaced,
    so a failure in one leaves every earlier board in place.
    """
    listings = tables.listings(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    boards = publish_together(spark, {
        "top_rated": top_rated(listings),
        "top_superhost": superhost_listings_board(listings),
        "most_loved": most_loved(listings, reviews),
    }, LEADERBOARD_DIR)
    parts = [boards["top_rated"].select(F.lit("top_rated").alias("board"), "rank",
                                        F.col("id").alias("listing_id")),
             boards["top_superhost"].select(F.lit("top_superhost").alias("board"), "rank",
                                            F.col("id").alias("listing_id")),
             boards["most_loved"].select(F.lit("most_loved").alias("board"), "rank",
                                         "listing_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PUBLISH_LEADERBOARDS_SQL = f"""
SELECT 'top_rated' AS board, rank, id AS listing_id FROM ({TOP_RATED_LISTINGS_SQL})
UNION ALL
SELECT 'top_superhost' AS board, rank, id AS listing_id FROM ({TOP_SUPERHOST_LISTINGS_SQL})
UNION ALL
SELECT 'most_loved' AS board, rank, listing_id FROM ({MOST_LOVED_LISTINGS_SQL})
"""


# ---------------------------------------------------------------- reviews of the top ten

def reviews_of_top(top: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews of a bounded top-k set of listings, best listing first.

    ``top`` has at most k rows, so it is broadcast; the reviews are filtered
    before their de-duplication shuffle.
    """
    t = top.select("rank", F.col("id").alias("listing_id"), "weighted_score")
    r = (reviews.filter(F.col("listing_id").isNotNull() & F.col("date").isNotNull()
                        & F.col("comments").isNotNull())
         .join(F.broadcast(t), "listing_id", "inner")
         .dropDuplicates(["id"]))
    return (r.select("rank", "listing_id", "weighted_score", "id", "date", "comments")
            .orderBy("rank", "date", "id"))


def reviews_of_top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_rated(tables.listings(spark, data_dir, active()))
    return reviews_of_top(top, tables.reviews_as_stored(spark, data_dir))


REVIEWS_OF_TOP_LISTINGS_SQL = f"""
WITH t AS ({TOP_RATED_LISTINGS_SQL}),
r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT t.rank, r.listing_id, t.weighted_score, r.id, r.date, r.comments
FROM r JOIN t ON r.listing_id = t.id
WHERE r.date IS NOT NULL AND r.comments IS NOT NULL
ORDER BY t.rank, r.date, r.id
"""
