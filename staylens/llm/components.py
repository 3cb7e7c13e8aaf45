"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest of them (or the node).

    With ``larger_only`` the neighbours above the node move, otherwise the node
    and its neighbours below it.  Links run from ``a`` to a smaller ``b``.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has long columns ``a`` and ``b`` in any order; repeated links, self
    links and links with a null end do no harm.  Returns ``node`` and
    ``component``, one row per node with at least one link to another; an empty
    table gives an empty result.

    Alternates two contraction steps until every node hangs on its component's
    smallest id.  A step moves one row per link, and takes the minimum with
    partial aggregation, so a node with very many links is no bottleneck.
    """
    links = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
             .distinct())
    links = cut_lineage(links)
    seen = None
    while True:
        links = cut_lineage(_toward_smallest(_toward_smallest(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
