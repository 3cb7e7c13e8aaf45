"""Follow listings across scrapes: one row per version, with the dates it held."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import publish_together

log = logging.getLogger(__name__)

#: Raw values whose change starts a new version; null equals null.
FOLLOWED = {"name": "string", "price": "string", "minimum_nights": "long", "has_availability": "string"}
SCHEMA = "id long, valid_from date, valid_to date, " + ", ".join(f"{c} {t}" for c, t in FOLLOWED.items())


def apply_scrape(history: DataFrame, scrape: DataFrame, day: str) -> DataFrame:
    """The history after one more scrape, with what happened to each version.

    ``scrape`` has each id once.  Adds ``event``: ``new``, ``changed`` (on the version
    that starts), ``vanished`` or null.  Only current versions meet the scrape, and
    applying the latest scrape again changes nothing.
    """
    on = F.lit(day).cast("date")
    current = history.where("valid_to is null").select("id", F.struct("valid_from", *FOLLOWED).alias("old"))
    seen = scrape.select("id", F.struct(*FOLLOWED).alias("now"))
    same = F.lit(True)
    for c in FOLLOWED:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}"))
    had, has = F.col("old").isNotNull(), F.col("now").isNotNull()

    def version(side: str, start, end, event):
        return F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), *[F.col(f"{side}.{c}").alias(c) for c in FOLLOWED],
                        event.cast("string").alias("event"))

    none = F.lit(None)
    kept = F.when(had, version("old", F.col("old.valid_from"), F.when(~(has & same), on), F.when(~has, F.lit("vanished"))))
    started = F.when(has & ~(had & same), version("now", on, none, F.when(had, F.lit("changed")).otherwise(F.lit("new"))))
    moved = current.join(seen, "id", "full_outer").select("id", F.explode(F.array_compact(F.array(kept, started))).alias("v")).select("id", "v.*")
    return history.where("valid_to is not null").withColumn("event", none.cast("string")).unionByName(moved)


def keep_history(spark: SparkSession, scrapes: list[tuple[str, DataFrame]]) -> DataFrame:
    """Apply scrapes in date order to an empty history and return the stored result.

    After each scrape the history is published as ``history/listings`` and its number
    of new, changed and vanished listings as ``history/events``.
    """
    history = spark.createDataFrame([], SCHEMA)
    for day, scrape in sorted(scrapes, key=lambda s: s[0]):
        after = apply_scrape(history, scrape, day)
        stored = publish_together(spark, {"listings": after}, "history")["listings"]
        events = {r["event"]: r["count"] for r in stored.where("event is not null").groupBy("event").count().collect()}
        row = (day, *(events.get(e, 0) for e in ("new", "changed", "vanished")))
        publish_together(spark, {"events": spark.createDataFrame([row], "day string, new long, changed long, vanished long")}, "history")
        log.info("scrape of %s: %d new, %d changed, %d vanished", *row)
        history = stored.drop("event")
    return history
