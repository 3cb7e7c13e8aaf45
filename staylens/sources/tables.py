"""Readers for the input tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers apply the declared schema and, where a table may
carry exact repeated rows, return each key once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def once_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key.

    Rows sharing a key are exact copies in these inputs, so keeping any one of
    them is exact.  ``dropDuplicates`` on the key alone shuffles only the key's
    hash, and its partial aggregation removes most copies before the shuffle.
    """
    return df.dropDuplicates([key])


def listings(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Listings, each id once.

    ``where`` is applied before the de-duplication: rows sharing an id are
    identical, so filtering first gives the same rows while letting the
    predicate reach the Parquet scan and shrinking the shuffle.
    """
    raw = read_table(spark, data_dir, "listings")
    return once_by(raw if where is None else raw.where(where), "id")


def listings_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings exactly as stored, repeated rows included (for profiling)."""
    return read_table(spark, data_dir, "listings")


def reviews(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Reviews, each review id once (``where`` applied first, as for listings)."""
    raw = read_table(spark, data_dir, "reviews")
    return once_by(raw if where is None else raw.where(where), "id")


def reviews_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_requests")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")
