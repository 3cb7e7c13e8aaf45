"""Check a scrape before it is published, and set faulty rows aside with the reason."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_money
from ..session import cut_lineage
from ..sources import tables
from ..sources.schemas import LISTINGS_RAW
from ..sources.store import publish_table, publish_together
from .listing_values import LISTINGS_ONCE_SQL, date_sql
from .lookups import REVIEWS_ONCE_SQL

log = logging.getLogger(__name__)

LISTING_DATES = ["host_since", "first_review", "last_review"]
SCORES = [n for n in LISTINGS_RAW.names if n.startswith("review_scores_")]


def _unreadable(name: str, parsed: Column) -> Column:
    return F.col(name).isNotNull() & parsed.isNull()


def _with_problems(rows: DataFrame, tests: dict[str, list[Column]]) -> DataFrame:
    """Add ``problems``, the names of all tests of which a condition is true."""
    found = [F.when(F.greatest(*(F.coalesce(c, F.lit(False)) for c in [*conditions, F.lit(False)])), F.lit(name))
             for name, conditions in tests.items()]
    return rows.withColumn("problems", F.array_compact(F.array(*found)))


def check_listings(listings: DataFrame) -> DataFrame:
    """Listings with their ``problems``; a missing value is none."""
    return _with_problems(listings, {
        "price": [_unreadable("price", parse_money("price"))],
        "date": [_unreadable(c, parse_date(c)) for c in LISTING_DATES],
        "review_order": [parse_date("first_review") > parse_date("last_review")],
        "nights": [F.col("minimum_nights") > F.col("maximum_nights")],
        "score": [~F.col(c).between(0, 5) for c in SCORES],  # NaN lies above every number
    })


def check_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews with their ``problems``; only listing ids take part in the join."""
    known = listings.select(F.col("id").alias("listing_id"), F.lit(True).alias("_known")).distinct()
    return _with_problems(reviews.join(known, "listing_id", "left"), {
        "date": [_unreadable("date", parse_date("date"))],
        "unknown_listing": [F.col("_known").isNull() & F.col("listing_id").isNotNull()],
    }).drop("_known")


def scrape_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per faulty row and problem: ``source, id, problem``.

    Faultless rows are published as ``accepted/<table>``, the others with their
    problems as ``rejected/<table>``, and the counts as ``reports/quality_gate``.
    """
    listings = tables.listings(spark, data_dir)
    checked = {"listings": cut_lineage(check_listings(listings)),
               "reviews": cut_lineage(check_reviews(tables.reviews(spark, data_dir), listings))}
    good = F.size("problems") == 0
    publish_together(spark, {n: df.where(good).drop("problems") for n, df in checked.items()}, "accepted")
    rejected = publish_together(spark, {n: df.where(~good) for n, df in checked.items()}, "rejected")
    counts = [(n, *df.agg(F.count("*"), F.count_if(good), F.count_if(~good)).first()) for n, df in checked.items()]
    for c in counts:
        log.info("%s: %d rows read, %d accepted, %d quarantined", *c)
    publish_table(spark, spark.createDataFrame(counts, "source string, read long, accepted long, quarantined long"), "reports", "quality_gate")
    rows = [df.select(F.lit(n).alias("source"), "id", F.explode("problems").alias("problem")) for n, df in rejected.items()]
    return rows[0].unionByName(rows[1])


_PLAIN_PRICE = r"regexp_full_match(replace(regexp_replace(price, '^\$', ''), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
SCRAPE_QUALITY_GATE_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}), r AS ({REVIEWS_ONCE_SQL})
SELECT 'listings' AS source, id, 'price' AS problem FROM l WHERE NOT {_PLAIN_PRICE}
UNION ALL SELECT 'listings', id, 'date' FROM l
WHERE {' OR '.join(f'({c} IS NOT NULL AND ({date_sql(c)}) IS NULL)' for c in LISTING_DATES)}
UNION ALL SELECT 'listings', id, 'review_order' FROM l WHERE ({date_sql('first_review')}) > ({date_sql('last_review')})
UNION ALL SELECT 'listings', id, 'nights' FROM l WHERE minimum_nights > maximum_nights
UNION ALL SELECT 'listings', id, 'score' FROM l WHERE {' OR '.join(f'({c} < 0 OR {c} > 5)' for c in SCORES)}
UNION ALL SELECT 'reviews', id, 'date' FROM r WHERE date IS NOT NULL AND ({date_sql('date')}) IS NULL
UNION ALL SELECT 'reviews', id, 'unknown_listing' FROM r WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM l)
"""
