"""Lookups and group summaries over listings and reviews.

Reviews outnumber listings by more than twenty to one and one listing may own
a large share of them.  Jobs that only need per-listing review numbers count
reviews per listing first (partial aggregation makes the hot listing cheap);
the one job that attaches listing columns to every review relies on adaptive
execution to split the hot listing's partition (or to broadcast the listing
side when it is measured small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import listing_attrs as la
from ..functions.parse import parse_money
from ..operators.fill import null_safe_join
from ..sources import tables
from .listing_values import (LISTINGS_ONCE_SQL, PRICE_SQL, band_sql, filled_prices,
                             property_group_sql, with_price)

REVIEWS_ONCE_SQL = "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY id) = 1"


# ---------------------------------------------------------------- reviews with listings

def attach_listings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    side = listings.select(F.col("id").alias("listing_id"), "name", "neighbourhood_cleansed",
                           "room_type", parse_money("price").alias("price"))
    return (reviews.select("id", "listing_id", "date", "comments")
            .join(side, "listing_id", "left")
            .select("id", "listing_id", "date", "comments", "name", "neighbourhood_cleansed",
                    "room_type", "price"))


def reviews_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its listing's name, area, room type and parsed price;
    reviews of unknown listings keep null listing columns."""
    return attach_listings(tables.reviews(spark, data_dir), tables.listings(spark, data_dir))


REVIEWS_WITH_LISTINGS_SQL = f"""
WITH r AS ({REVIEWS_ONCE_SQL}), l AS ({LISTINGS_ONCE_SQL})
SELECT r.id, r.listing_id, r.date, r.comments, l.name, l.neighbourhood_cleansed, l.room_type,
       {PRICE_SQL.replace('(price', '(l.price')} AS price
FROM r LEFT JOIN l ON r.listing_id = l.id
"""


# ---------------------------------------------------------------- name search

def search_names(listings: DataFrame, text: str) -> DataFrame:
    """Listings whose name contains ``text`` ignoring case, one per distinct
    name: the most reviewed (null as 0), ties to the smaller id.

    The text is matched literally.  The best listing per name comes from one
    hash aggregate over an ordered struct, so a very common title costs no
    sort of its group.
    """
    needle = text.lower()
    hits = listings.filter(F.lower("name").contains(F.lit(needle)))
    best = F.max(F.struct(F.coalesce("number_of_reviews", F.lit(0)).alias("n"),
                          (-F.col("id")).alias("neg_id"),
                          F.col("number_of_reviews").alias("nor")))
    per_name = hits.groupBy("name").agg(best.alias("b"))
    return (per_name.select("name", (-F.col("b.neg_id")).alias("id"),
                            F.col("b.nor").alias("number_of_reviews"))
            .orderBy(F.coalesce("number_of_reviews", F.lit(0)).desc(), "id"))


def listing_name_search(spark: SparkSession, data_dir: str, text: str = "canal") -> DataFrame:
    """Listings whose title contains ``text`` (any case), one per distinct title."""
    hit = F.lower("name").contains(F.lit(text.lower()))
    return search_names(tables.listings(spark, data_dir, hit), text)


LISTING_NAME_SEARCH_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}),
h AS (SELECT name, id, number_of_reviews,
             row_number() OVER (PARTITION BY name ORDER BY coalesce(number_of_reviews, 0) DESC, id) AS rn
      FROM l WHERE contains(lower(name), lower('canal')))
SELECT name, id, number_of_reviews FROM h WHERE rn = 1
"""


# ---------------------------------------------------------------- title lookup

def lookup_titles(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Exact-title matches per request: count, first and last listing id."""
    per_name = (listings.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("first_id"),
                     F.max("id").alias("last_id")))
    return (requests.join(per_name, requests["title"] == per_name["name"], "left")
            .select("request_id", "title",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    "first_id", "last_id"))


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recommendation request's title to its first and last listing."""
    return lookup_titles(tables.rec_requests(spark, data_dir), tables.listings(spark, data_dir))


TITLE_LOOKUP_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}),
n AS (SELECT name, count(*) AS matches, min(id) AS first_id, max(id) AS last_id FROM l
      WHERE name IS NOT NULL GROUP BY name)
SELECT request_id, title, CAST(coalesce(matches, 0) AS BIGINT) AS matches, first_id, last_id
FROM rec_requests LEFT JOIN n ON rec_requests.title = n.name
"""


# ---------------------------------------------------------------- budget band counts

def band_counts(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings per budget band of each request, with the band's price range."""
    priced = filled_prices(listings).withColumn("band", la.budget_band("price_filled"))
    per_band = (priced.where(F.col("band").isNotNull()).groupBy("band")
                .agg(F.count(F.lit(1)).alias("listings"), F.min("price_filled").alias("min_price"),
                     F.max("price_filled").alias("max_price")))
    req = requests.select("request_id", la.budget_band("price").alias("band"))
    return (req.join(per_band, "band", "left")
            .select("request_id", "band", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
                    "min_price", "max_price"))


def budget_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_counts(tables.rec_requests(spark, data_dir), tables.listings(spark, data_dir))


_FILLED_SQL = f"""
  l AS (SELECT id, name, listing_url, picture_url, neighbourhood_cleansed, {PRICE_SQL} AS price
        FROM ({LISTINGS_ONCE_SQL})),
  m AS (SELECT neighbourhood_cleansed, avg(price) AS gm FROM l GROUP BY 1),
  f AS (SELECT l.*, CASE WHEN price IS NULL OR price = 0 THEN coalesce(gm, 0) ELSE price END AS price_filled
        FROM l LEFT JOIN m ON l.neighbourhood_cleansed IS NOT DISTINCT FROM m.neighbourhood_cleansed)"""

BUDGET_BAND_COUNTS_SQL = f"""
WITH {_FILLED_SQL},
b AS (SELECT {band_sql('price_filled', la.BUDGET_BAND_BINS)} AS band, price_filled FROM f),
c AS (SELECT band, count(*) AS listings, min(price_filled) AS min_price, max(price_filled) AS max_price
      FROM b WHERE band IS NOT NULL GROUP BY band),
q AS (SELECT request_id, {band_sql('price', la.BUDGET_BAND_BINS)} AS band FROM rec_requests)
SELECT request_id, q.band, CAST(coalesce(listings, 0) AS BIGINT) AS listings, min_price, max_price
FROM q LEFT JOIN c ON q.band = c.band
"""


# ---------------------------------------------------------------- random showcase

def random_listings(listings: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, listings) distinct listings drawn uniformly by seed.

    Listings are ordered by a seeded 64-bit hash of the id (ties by id), which
    is a fixed pseudo-random permutation independent of partitioning; the
    first n are kept by a distributed top-n.  Only those n rows meet the
    neighbourhood price means.
    """
    priced = with_price(listings)
    drawn = (priced.orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id")).limit(n))
    means = priced.groupBy("neighbourhood_cleansed").agg(F.avg("price").alias("gm"))
    out = null_safe_join(drawn, means, ["neighbourhood_cleansed"])
    return out.select("id", "name", "listing_url",
                      F.when(F.col("price").isNull() | (F.col("price") == 0),
                             F.coalesce("gm", F.lit(0.0))).otherwise(F.col("price")).alias("price"))


def random_priced_listings(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """The showcase draw: n random listings with neighbourhood-filled prices."""
    return random_listings(tables.listings(spark, data_dir), n, seed)


# ---------------------------------------------------------------- neighbourhood summary

def market_summary(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per neighbourhood: counts, median price, superhost share, mean rating
    and review volume.

    Reviews are counted per listing first, then those counts are attached to
    the listings, so the hot listing's reviews never travel as rows.  The
    median is exact (``percentile`` keeps one count per distinct price).
    """
    price = parse_money("price")
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    base = listings.select("id", "neighbourhood_cleansed", "has_availability",
                           "host_is_superhost", "review_scores_rating", price.alias("price"))
    joined = base.join(per_listing, base["id"] == per_listing["listing_id"], "left")
    return joined.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("has_availability") == "t").alias("active"),
        F.median(F.when(F.col("price") > 0, F.col("price"))).alias("median_price"),
        (F.count_if(F.col("host_is_superhost") == "t") / F.count(F.lit(1))).alias("superhost_share"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("reviews"))


def neighbourhood_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_summary(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


NEIGHBOURHOOD_MARKET_SUMMARY_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}), r AS ({REVIEWS_ONCE_SQL}),
c AS (SELECT listing_id, count(*) AS n FROM r GROUP BY 1),
j AS (SELECT l.*, {PRICE_SQL.replace('(price', '(l.price')} AS p, c.n FROM l LEFT JOIN c ON c.listing_id = l.id)
SELECT neighbourhood_cleansed, count(*) AS listings,
       count(*) FILTER (WHERE has_availability = 't') AS active,
       median(p) FILTER (WHERE p > 0) AS median_price,
       (count(*) FILTER (WHERE host_is_superhost = 't')) / count(*) AS superhost_share,
       avg(review_scores_rating) AS mean_rating,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews
FROM j GROUP BY neighbourhood_cleansed
"""


# ---------------------------------------------------------------- group means

def grouped_price_means(listings: DataFrame) -> DataFrame:
    """Mean price per (area, room type, property group) with the two coarser
    subtotals, from one ``rollup`` aggregate."""
    df = with_price(listings).withColumn("property_group", la.property_group())
    keys = ["neighbourhood_cleansed", "room_type", "property_group"]
    rolled = df.rollup(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                                  F.grouping_id().alias("gid"))
    # grouping_id bits: property_group = 1, room_type = 2, neighbourhood = 4.
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1))
    return (rolled.withColumn("level", level.cast("int")).where(F.col("level").isNotNull())
            .select("level", *keys, "n", "mean_price"))


def price_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_price_means(tables.listings(spark, data_dir))


PRICE_MEAN_BY_GROUP_SQL = f"""
WITH l AS (SELECT neighbourhood_cleansed, room_type, {property_group_sql()} AS property_group,
                  {PRICE_SQL} AS price FROM ({LISTINGS_ONCE_SQL}))
SELECT 3 AS level, neighbourhood_cleansed, room_type, property_group, count(*) AS n, avg(price) AS mean_price
FROM l GROUP BY ALL
UNION ALL
SELECT 2, neighbourhood_cleansed, room_type, NULL, count(*), avg(price) FROM l GROUP BY 2, 3
UNION ALL
SELECT 1, neighbourhood_cleansed, NULL, NULL, count(*), avg(price) FROM l GROUP BY 2
"""


def _snake(label: str) -> str:
    return label.lower().replace(" ", "_")


def pivot_price_means(listings: DataFrame) -> DataFrame:
    """Mean price per (area, room type) with one column per property group.

    Written as one aggregate of conditional means over the fixed group list,
    so rows whose group is null still form their (area, room type) row.
    """
    df = with_price(listings).withColumn("property_group", la.property_group())
    cols = [F.avg(F.when(F.col("property_group") == g, F.col("price"))).alias(_snake(g))
            for g in la.PROPERTY_GROUPS]
    return df.groupBy("neighbourhood_cleansed", "room_type").agg(*cols)


def price_pivot_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_price_means(tables.listings(spark, data_dir))


PRICE_PIVOT_BY_GROUP_SQL = f"""
WITH l AS (SELECT neighbourhood_cleansed, room_type, {property_group_sql()} AS g,
                  {PRICE_SQL} AS price FROM ({LISTINGS_ONCE_SQL}))
SELECT neighbourhood_cleansed, room_type,
  {', '.join(f"avg(price) FILTER (WHERE g = '{g}') AS {_snake(g)}" for g in la.PROPERTY_GROUPS)}
FROM l GROUP BY ALL
"""
