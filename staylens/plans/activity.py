"""Host, reviewer and review-volume summaries.

All three aggregate the review table before anything meets the listings, so
a listing, host or reviewer that owns a large share of the rows is absorbed
by partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..sources import tables
from .listing_values import LISTINGS_ONCE_SQL, date_sql
from .lookups import REVIEWS_ONCE_SQL


def host_portfolios(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per host: listings, areas, superhost listings, mean rating and the
    distinct reviews their listings received."""
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    joined = listings.join(per_listing, listings["id"] == per_listing["listing_id"], "left")
    return joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood_cleansed").alias("areas"),
        F.count_if(F.col("host_is_superhost") == "t").alias("superhost_listings"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"))


def host_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host with the size and reception of its portfolio."""
    return host_portfolios(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


HOST_PORTFOLIO_SUMMARY_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}), r AS ({REVIEWS_ONCE_SQL}),
c AS (SELECT listing_id, count(*) AS n FROM r GROUP BY 1)
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS areas,
       count(*) FILTER (WHERE host_is_superhost = 't') AS superhost_listings,
       avg(review_scores_rating) AS mean_rating, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews
FROM l LEFT JOIN c ON c.listing_id = l.id GROUP BY host_id
"""


def reviewer_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews, distinct listings reviewed and the
    first and last valid review date."""
    d = parse_date("date")
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each reviewer writes and over which period."""
    return reviewer_summary(tables.reviews(spark, data_dir))


REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings,
       min({date_sql('date')}) AS first_date, max({date_sql('date')}) AS last_date
FROM ({REVIEWS_ONCE_SQL}) GROUP BY reviewer_id
"""


def monthly_volume(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct reviews per calendar month and how many concern known listings."""
    known = listings.select(F.col("id").alias("listing_id")).withColumn("known", F.lit(1))
    per_month = (reviews.select("listing_id", F.date_trunc("month", parse_date("date")).cast("date").alias("month"))
                 .where(F.col("month").isNotNull())
                 .groupBy("month", "listing_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_month.join(known, "listing_id", "left")
            .groupBy("month").agg(F.sum("n").cast("long").alias("reviews"),
                                  F.sum(F.when(F.col("known") == 1, F.col("n")).otherwise(0))
                                  .cast("long").alias("reviews_of_known_listings"),
                                  F.count(F.lit(1)).alias("listings_reviewed")))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume per month; late-arriving rows count in their own month."""
    return monthly_volume(tables.reviews(spark, data_dir), tables.listings(spark, data_dir))


MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH r AS (SELECT listing_id, CAST(date_trunc('month', {date_sql('date')}) AS DATE) AS month FROM ({REVIEWS_ONCE_SQL})),
k AS (SELECT DISTINCT id FROM listings)
SELECT month, count(*) AS reviews, count(k.id) AS reviews_of_known_listings,
       count(DISTINCT listing_id) AS listings_reviewed
FROM r LEFT JOIN k ON k.id = r.listing_id WHERE month IS NOT NULL GROUP BY month
"""
