"""Typed ingestion of the raw listings scrape and review dump, and CSV exchange.

Inputs are read with declared schemas (never inferred), each key is kept
once, text fields are typed with null for malformed values, and the typed
tables are written under ``<storage root>/tables``.  Every other column is
copied byte for byte.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import parse_date, parse_flag, parse_money
from ..session import run_path
from ..sources.store import publish_table
from ..sources import tables
from ..sources.schemas import TYPED_LISTING_COLUMNS
from .listing_values import LISTINGS_ONCE_SQL, PRICE_SQL, date_sql
from .lookups import REVIEWS_ONCE_SQL

log = logging.getLogger(__name__)

LISTING_DATE_COLUMNS = ["host_since", "first_review", "last_review", "calendar_last_scraped"]
LISTING_FLAG_COLUMNS = ["host_is_superhost", "has_availability", "instant_bookable"]


@dataclass
class IngestReport:
    table: str
    rows_read: int
    rows_written: int
    orphans: int | None = None


def type_listings(raw: DataFrame) -> DataFrame:
    """Raw listings with price, dates and flags typed; all columns kept."""
    typed = {"price": parse_money("price")}
    typed.update({c: parse_date(c) for c in LISTING_DATE_COLUMNS})
    typed.update({c: parse_flag(c) for c in LISTING_FLAG_COLUMNS})
    return raw.withColumns(typed)


def ingest_listings_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, IngestReport]:
    raw = tables.listings_as_stored(spark, data_dir)
    written = publish_table(spark, type_listings(tables.once_by(raw, "id")), "tables", "listings")
    report = IngestReport("listings", raw.count(), written.count())
    log.info("ingest %s: read %d rows, wrote %d", report.table, report.rows_read, report.rows_written)
    return written, report


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings, each id once, written as the typed listings table."""
    written, _ = ingest_listings_table(spark, data_dir)
    return written.select(*TYPED_LISTING_COLUMNS)


def _flag_sql(c: str) -> str:
    return f"CASE {c} WHEN 't' THEN true WHEN 'f' THEN false END AS {c}"


INGEST_LISTINGS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, host_id, name, neighbourhood_cleansed, room_type, property_type, accommodates, bedrooms,
       beds, {PRICE_SQL} AS price, {date_sql('host_since')} AS host_since,
       {date_sql('first_review')} AS first_review, {date_sql('last_review')} AS last_review,
       {date_sql('calendar_last_scraped')} AS calendar_last_scraped,
       {_flag_sql('host_is_superhost')}, {_flag_sql('has_availability')}, {_flag_sql('instant_bookable')},
       number_of_reviews, reviews_per_month, review_scores_rating
FROM l
"""


def type_reviews(raw: DataFrame) -> DataFrame:
    return raw.select("id", "listing_id", parse_date("date").alias("review_date"),
                      "reviewer_id", "reviewer_name", "comments")


def ingest_reviews_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, IngestReport]:
    """Typed reviews, each id once, flagged when their listing is unknown.

    The listing ids are reduced to their distinct set before the join, and
    adaptive execution splits the partition of a listing holding a large
    share of the reviews.
    """
    raw = tables.reviews_as_stored(spark, data_dir)
    known = tables.read_table(spark, data_dir, "listings").select(
        F.col("id").alias("listing_id")).distinct().withColumn("listing_known", F.lit(True))
    typed = (type_reviews(tables.once_by(raw, "id")).join(known, "listing_id", "left")
             .withColumn("listing_known", F.coalesce("listing_known", F.lit(False)))
             .select("id", "listing_id", "review_date", "reviewer_id", "reviewer_name", "comments",
                     "listing_known"))
    written = publish_table(spark, typed, "tables", "reviews")
    orphans = written.where(~F.col("listing_known")).count()
    report = IngestReport("reviews", raw.count(), written.count(), orphans)
    log.info("ingest reviews: read %d rows, wrote %d, %d of unknown listings",
             report.rows_read, report.rows_written, orphans)
    return written, report


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    written, _ = ingest_reviews_table(spark, data_dir)
    return written


INGEST_REVIEWS_SQL = f"""
WITH r AS ({REVIEWS_ONCE_SQL}), k AS (SELECT DISTINCT id FROM listings)
SELECT r.id, r.listing_id, {date_sql('r.date')} AS review_date, r.reviewer_id, r.reviewer_name,
       r.comments, k.id IS NOT NULL AS listing_known
FROM r LEFT JOIN k ON k.id = r.listing_id
"""


# ---------------------------------------------------------------- CSV exchange

TYPED_LISTINGS_SCHEMA = T.StructType([
    T.StructField(c, t, True) for c, t in [
        ("id", T.LongType()), ("host_id", T.LongType()), ("name", T.StringType()),
        ("neighbourhood_cleansed", T.StringType()), ("room_type", T.StringType()),
        ("property_type", T.StringType()), ("accommodates", T.LongType()),
        ("bedrooms", T.DoubleType()), ("beds", T.DoubleType()), ("price", T.DoubleType()),
        ("host_since", T.DateType()), ("first_review", T.DateType()),
        ("last_review", T.DateType()), ("calendar_last_scraped", T.DateType()),
        ("host_is_superhost", T.BooleanType()), ("has_availability", T.BooleanType()),
        ("instant_bookable", T.BooleanType()), ("number_of_reviews", T.LongType()),
        ("reviews_per_month", T.DoubleType()), ("review_scores_rating", T.DoubleType())]])

# Options that make text survive a CSV trip: quoted fields may hold newlines,
# commas and doubled quotes; outer spaces are kept; null is written as \\N and
# empty text as "".
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N", "emptyValue": '""', "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    """Apply a change to every text column."""
    return df.withColumns({c: change(F.col(c)) for c, t in df.dtypes if t == "string"})


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files; text that looks like the null mark gets one more backslash."""
    df = _text_columns(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = dict(CSV_OPTIONS, emptyValue="", mode="FAILFAST")
    df = spark.read.schema(schema).options(**opts).csv(path)
    return _text_columns(df, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))


def csv_roundtrip_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed listings as header CSV files and read them back."""
    typed = ingest_listings(spark, data_dir)
    path = run_path(spark, "exchange", "listings_csv")
    write_csv(typed, path)
    return read_csv(spark, path, TYPED_LISTINGS_SCHEMA)


CSV_ROUNDTRIP_LISTINGS_SQL = INGEST_LISTINGS_SQL
