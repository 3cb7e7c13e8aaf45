"""Publishing result tables and models under the shared storage root.

Publishing never deletes.  Each run writes its tables into a new
``version=<time>-<id>`` folder and then appends one row per table to the
folder's ``_published`` log; readers take the latest logged version.  The
log append is the commit: a run that fails before it leaves the previous
versions as the current ones, and a set of tables published together
becomes visible together.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import storage_path

log = logging.getLogger(__name__)

LOG_DIR = "_published"


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, base: str, names: list[str], version: str) -> None:
    entries = spark.createDataFrame([(n, version) for n in names], "table string, version string")
    entries.write.mode("append").parquet(f"{base}/{LOG_DIR}")


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], *parts: str,
                     partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write every table as a new version, then commit them in one log append."""
    base = storage_path(spark, *parts)
    version = new_version()
    written = {}
    for name, df in tables.items():
        path = f"{base}/{name}/version={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written[name] = spark.read.parquet(path)
    _commit(spark, base, list(tables), version)
    log.info("published %s version %s: %s", "/".join(parts), version, ", ".join(tables))
    return written


def publish_table(spark: SparkSession, df: DataFrame, *parts: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Publish one table at ``<root>/<parts...>`` and return the stored rows."""
    *folder, name = parts
    return publish_together(spark, {name: df}, *folder, partition_by=partition_by)[name]


def latest_version(spark: SparkSession, *parts: str) -> str:
    *folder, name = parts
    base = storage_path(spark, *folder)
    row = (spark.read.parquet(f"{base}/{LOG_DIR}").where(F.col("table") == name)
           .agg(F.max("version").alias("v")).first())
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"nothing published at {'/'.join(parts)}")
    return row["v"]


def version_path(spark: SparkSession, *parts: str, version: str) -> str:
    *folder, name = parts
    return f"{storage_path(spark, *folder)}/{name}/version={version}"


def read_published(spark: SparkSession, *parts: str) -> DataFrame:
    """The latest committed version of a published table."""
    return spark.read.parquet(version_path(spark, *parts, version=latest_version(spark, *parts)))


def save_model(spark: SparkSession, model, *parts: str) -> str:
    """Save a Spark ML model as a new committed version; returns its path."""
    *folder, name = parts
    version = new_version()
    path = version_path(spark, *parts, version=version)
    model.write().save(path)
    _commit(spark, storage_path(spark, *folder), [name], version)
    return path


def latest_model_path(spark: SparkSession, *parts: str) -> str:
    return version_path(spark, *parts, version=latest_version(spark, *parts))
