"""Spark session settings and the shared storage location for written tables.

Every job that writes (leaderboards, typed tables, models, stream state) writes
under one root folder.  On a cluster that root must be shared storage, so it is
taken from the session: ``spark.staylens.storage.dir`` when set, otherwise
``<spark.checkpoint.dir>/staylens``, otherwise ``<spark.sql.warehouse.dir>/staylens``.  Nothing here invents a machine-local
folder; callers such as tests set ``spark.checkpoint.dir`` themselves when it is
unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spark.staylens.storage.dir"

# Settings the library relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions (one
# listing may own a large share of all reviews) and turns a join into a
# broadcast only when the measured side is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream de-duplication state grows with every review id seen; RocksDB
    # keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "staylens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, configured if it has none.

    ``spark.checkpoint.dir`` wins when set.  Otherwise the folder becomes
    ``<storage root>/checkpoints`` -- under the explicit storage setting or
    the warehouse folder where the cluster keeps managed tables -- so
    checkpoints land on the same shared storage as the published tables.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or storage_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Root folder for every table and model the library writes."""
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse folder is where the cluster keeps managed tables.
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/staylens"


def storage_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_root(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name for one run of a job (never reused, never removed)."""
    return storage_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before iterative work (model fits, repeated scans) so that a lost
    executor re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame, rows_per_partition: int = 200_000, least_rows: int = 5_000) -> DataFrame:
    """Checkpoint ``df`` and narrow it to one partition per core, or to one per
    ``rows_per_partition`` rows if those are more.

    Iterative fits run one job per step (per tree level, per k-means round);
    on a small input most of each job is task overhead, so no partition gets
    fewer than ``least_rows`` rows.  Coalescing is narrow: no shuffle.
    """
    cut = cut_lineage(df)
    rows = cut.count()
    wanted = max(1, -(-rows // rows_per_partition), min(rows // least_rows, df.sparkSession.sparkContext.defaultParallelism))
    return cut.coalesce(wanted) if wanted < cut.rdd.getNumPartitions() else cut
