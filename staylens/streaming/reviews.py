"""Structured Streaming jobs over the review feed.

Review files arrive in a folder and are read as a file stream.  Repeated
review ids are dropped by the stream's own de-duplication state (any age:
a repeat may arrive batches later, so no watermark bounds that state).  Each
job keeps its progress in a checkpoint, so a stopped job restarts where it
left off without losing or repeating a batch:

* the typed review table is a file sink, which commits each batch exactly
  once through its own metadata log;
* the per-listing jobs keep running aggregates in the state store and, for
  each batch, write the rows it changed to ``updates/batch_id=N``.  A replayed
  batch repeats exactly the same rows, so the current value of a listing is
  its row from the highest batch id.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..operators.sentiment import score_reviews
from ..plans.listing_values import date_sql
from ..plans.lookups import REVIEWS_ONCE_SQL
from ..plans.sentiment import REVIEW_SENTIMENT_SQL
from ..session import storage_path
from ..sources import tables
from ..sources.schemas import REVIEWS_RAW


def source_glob(data_dir: str, name: str = "reviews") -> str:
    """Stream source path for a table folder or single file.

    The file source needs a folder or a pattern; bracketing the last character
    turns the table path into a pattern that matches it either way.
    """
    path = tables.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def review_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS_RAW)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _job_root(spark: SparkSession, job: str, source: str) -> str:
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return storage_path(spark, "streams", job, key)


# ---------------------------------------------------------------- typed ingest

def ingest_review_stream(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each distinct review once to a typed Parquet table; run to the
    end of the available input."""
    typed = (stream.dropDuplicates(["id"])
             .select("id", "listing_id", parse_date("date").alias("review_date"),
                     "reviewer_id", "reviewer_name", "comments"))
    query = (typed.writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def reviews_stream_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the review files into the typed review table; restart-safe."""
    source = source_glob(data_dir)
    root = _job_root(spark, "reviews_ingest", source)
    ingest_review_stream(review_stream(spark, source, max_files), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


# ---------------------------------------------------------------- running per-listing state

def _run_updates(rows: DataFrame, root: str, mode: str = "update",
                 summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again under a new attempt
        # folder; readers take one row per key from the highest batch, so a
        # repeat changes nothing and no earlier output is ever removed.
        attempt = uuid.uuid4().hex[:12]
        summarise(batch).write.mode("errorifexists").parquet(f"{root}/updates/batch_id={batch_id}/attempt={attempt}")

    query = (rows.writeStream.outputMode(mode).foreachBatch(write_batch)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_state(spark: SparkSession, root: str, keys: list[str], value_cols: list[str],
                  schema: str) -> DataFrame:
    """Latest value of each key across the written batch updates."""
    try:
        updates = spark.read.parquet(f"{root}/updates")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = F.max_by(F.struct(*value_cols), F.struct("batch_id", "attempt"))
    return updates.groupBy(*keys).agg(latest.alias("s")).select(*keys, *[f"s.{c}" for c in value_cols])


def review_counts_stream(stream: DataFrame, root: str) -> None:
    agg = (stream.dropDuplicates(["id"])
           .withColumn("review_date", parse_date("date"))
           .groupBy("listing_id")
           .agg(F.count(F.lit(1)).alias("reviews"), F.min("review_date").alias("first_date"),
                F.max("review_date").alias("last_date")))
    _run_updates(agg, root)


def listing_review_counts_stream(spark: SparkSession, data_dir: str,
                                 max_files: int | None = None) -> DataFrame:
    """Per-listing review count and first/last review date, kept up to date
    from the review stream."""
    source = source_glob(data_dir)
    root = _job_root(spark, "listing_review_counts", source)
    review_counts_stream(review_stream(spark, source, max_files), root)
    return current_state(spark, root, ["listing_id"], ["reviews", "first_date", "last_date"],
                         "listing_id bigint, reviews bigint, first_date date, last_date date")


def sentiment_stream(stream: DataFrame, lexicon: DataFrame, root: str) -> None:
    """Write each batch's review count and sentiment sum per listing.

    Sums of different batches add up, so the stream keeps no state but the
    review ids that it has seen.
    """
    def summarise(batch: DataFrame) -> DataFrame:
        return (score_reviews(batch, lexicon).groupBy("listing_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.sum("sentiment").alias("sentiment_sum")))

    new = stream.dropDuplicates(["id"]).where(F.col("comments").isNotNull())
    _run_updates(new, root, "append", summarise)


def listing_sentiment_stream(spark: SparkSession, data_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Each listing's mean review sentiment, kept up to date from the stream."""
    source = source_glob(data_dir)
    root = _job_root(spark, "listing_sentiment", source)
    sentiment_stream(review_stream(spark, source, max_files), tables.lexicon(spark, data_dir), root)
    parts = current_state(spark, root, ["batch_id", "listing_id"], ["reviews", "sentiment_sum"],
                          "batch_id int, listing_id bigint, reviews bigint, sentiment_sum double")
    return (parts.groupBy("listing_id").agg(F.sum("reviews").alias("reviews"), F.sum("sentiment_sum").alias("s"))
            .select("listing_id", "reviews", (F.col("s") / F.col("reviews")).alias("mean_sentiment")))


REVIEWS_STREAM_INGEST_SQL = f"""
SELECT id, listing_id, {date_sql('date')} AS review_date, reviewer_id, reviewer_name, comments
FROM ({REVIEWS_ONCE_SQL})
"""

LISTING_REVIEW_COUNTS_STREAM_SQL = f"""
SELECT listing_id, count(*) AS reviews, min(d) AS first_date, max(d) AS last_date
FROM (SELECT listing_id, {date_sql('date')} AS d FROM ({REVIEWS_ONCE_SQL})) GROUP BY listing_id
"""

LISTING_SENTIMENT_STREAM_SQL = f"""
SELECT listing_id, count(*) AS reviews, avg(sentiment) AS mean_sentiment
FROM ({REVIEW_SENTIMENT_SQL}) WHERE sentiment IS NOT NULL GROUP BY listing_id
"""
