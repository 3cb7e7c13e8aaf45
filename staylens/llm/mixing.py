"""Mix documents so that their tokens follow target shares in several respects.

Iterative proportional fitting: the token weights of all combinations of, say,
source, language and topic are scaled to each respect's goals in turn, until all
hold together.  No combination gives more tokens than it has.  A document is then
drawn with the probability that its combination's new weight gives it.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, sized

log = logging.getLogger(__name__)

#: Fitting ends when every value is within this factor of its goal, or after so
#: many rounds (goals that contradict each other are met as well as possible).
CLOSE, ROUNDS = 1.01, 12

#: Combinations of values that are fitted in memory: a few megabytes.
AT_ONCE = 50_000

#: Share of all tokens that a mixture without a stated budget keeps at least.
LEAST = 0.5


def tempered_shares(cells: DataFrame, by: str, power: float = 0.7) -> DataFrame:
    """Target shares between the present ones (power 1) and equal ones (power 0).

    Returns the respect's column, its ``tokens`` and ``share``.
    """
    sizes = cells.groupBy(by).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").withColumn("raised", F.pow("tokens", F.lit(power)))
    return sizes.crossJoin(F.broadcast(sizes.agg(F.sum("raised").alias("all")))).select(by, "tokens", (F.col("raised") / F.col("all")).alias("share"))


def goals(shares: DataFrame, budget: float) -> DataFrame:
    """Add ``goal``, the tokens to take of each value, ``budget`` in all.

    Values with fewer tokens than their share of the budget are taken whole; the
    others make up for them in proportion to their shares.
    """
    level, whole = budget, -1
    while True:
        short = F.col("share") * level >= F.col("tokens")
        held = shares.agg(F.count_if(short).alias("whole"), F.sum(F.when(short, F.col("tokens"))).alias("tokens"),
                          F.sum(F.when(~short, F.col("share"))).alias("share")).first()
        # The level only rises.  A value right at it may fall back by a rounding error.
        if held["whole"] <= whole or not held["share"]:
            return shares.withColumn("goal", F.least(F.col("share") * level, F.col("tokens").cast("double")))
        whole, level = held["whole"], (budget - (held["tokens"] or 0)) / held["share"]


def rake(cells: DataFrame, wanted: dict[str, DataFrame], at_once: int = AT_ONCE) -> DataFrame:
    """Add ``taken`` to ``cells``: how many of their tokens meet all goals.

    ``cells`` has a column for each respect and ``tokens``.  Each table in
    ``wanted`` has the respect's column and ``goal``.  Up to ``at_once`` cells are
    fitted in memory, more by Spark jobs; both take the same steps.
    """
    if cells.count() <= at_once:
        return _rake_in_memory(cells, wanted)
    return _rake_by_jobs(cells, wanted)


def _rake_in_memory(cells: DataFrame, wanted: dict[str, DataFrame]) -> DataFrame:
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    places, goal_of = {}, {}
    for by, goal in wanted.items():
        values, places[by] = np.unique(np.array(table[by].to_pylist(), object), return_inverse=True)
        known = {r[by]: r["goal"] for r in goal.collect()}
        goal_of[by] = np.array([known[v] for v in values], float)
    weight = tokens.copy()
    for _ in range(ROUNDS if len(tokens) else 0):
        off = 0.0
        for by, goal in goal_of.items():
            full, size = weight >= tokens, len(goal)
            fixed = np.bincount(places[by], np.where(full, tokens, 0.0), size)
            free = np.bincount(places[by], np.where(full, 0.0, weight), size)
            # Cells that are taken whole give no more: the others fill the gap.
            fill = (free > 0) & (goal > fixed)
            factor = np.where(fill, (goal - fixed) / np.where(free > 0, free, 1.0), goal / (fixed + free))
            off = max(off, float(np.abs(np.log((fixed + free) / goal)).max()))
            weight = weight * factor[places[by]]
        if off < CLOSE - 1:
            break
    return cells.sparkSession.createDataFrame(table.append_column("taken", pa.array(np.minimum(weight, tokens))))


def _rake_by_jobs(cells: DataFrame, wanted: dict[str, DataFrame]) -> DataFrame:
    # A weight may exceed the cell's tokens; what is taken never does.
    cells = cut_lineage(cells.withColumns({"weight": F.col("tokens").cast("double"), "off": F.lit(0.0)}))
    full = F.col("weight") >= F.col("tokens")
    for _ in range(ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for by, goal in wanted.items():
            now = cells.groupBy(by).agg(F.sum(F.when(full, F.col("tokens")).otherwise(0.0)).alias("fixed"),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"))
            # Cells that are taken whole give no more: the others fill the gap.
            factor = now.join(goal, by).select(
                by, F.when((F.col("free") > 0) & (F.col("goal") > F.col("fixed")), (F.col("goal") - F.col("fixed")) / F.nullif("free", F.lit(0.0)))
                .otherwise(F.col("goal") / (F.col("fixed") + F.col("free"))).alias("factor"),
                F.abs(F.log((F.col("fixed") + F.col("free")) / F.col("goal"))).alias("miss"))
            # Both the sums and the join read the cells: without a cut here, the
            # plan would double with each step.
            cells = cut_lineage(cells.join(factor, by).withColumns(
                {"weight": F.col("weight") * F.col("factor"), "off": F.greatest("off", "miss")}).drop("factor", "miss"))
        if (cells.agg(F.max("off")).first()[0] or 0) < CLOSE - 1:
            break
    return cells.withColumn("taken", F.least("weight", F.col("tokens").cast("double"))).drop("weight", "off")


def unfilled(taken: DataFrame, shares: DataFrame, by: str) -> float:
    """Share of the mixture that values too small for their target leave to others."""
    total = taken.agg(F.sum("taken")).first()[0] or 1.0
    now = taken.groupBy(by).agg(F.sum("taken").alias("taken"))
    return shares.join(now, by).agg(F.sum(F.greatest(F.col("share") - F.col("taken") / total, F.lit(0.0)))).first()[0] or 0.0


def mix(docs: DataFrame, respects: list[str], power: float = 0.7, seed: str = "mix", budget: int | None = None) -> DataFrame:
    """Decide for each document whether it enters the mixture.

    ``docs`` needs ``doc_id``, ``n_tokens`` and the columns named in
    ``respects``; other columns stay.  Adds ``probability`` and ``drawn``.

    ``budget`` is the expected number of tokens drawn, at most all.  Without it,
    the mixture is as large as exact target shares allow, but keeps at least
    ``LEAST`` of all tokens.  Sources, languages or topics with fewer tokens than
    their share of the budget are taken whole and the others fill the gap, so a
    rare one never thins out the rest; the log tells how large the gap is.

    A null in a respect is a value of its own.  Documents without tokens have no
    weight and are never drawn.  Draws depend on the id and the seed alone:
    repeated rows are drawn together.
    """
    keys = [f"_{name}" for name in respects]
    docs = docs.withColumns({key: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for key, name in zip(keys, respects)})
    cells = sized(docs.groupBy(*keys).agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).where("tokens > 0"))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    shares = {key: sized(tempered_shares(cells, key, power)) for key in keys}
    if budget is None:
        exact = [table.agg(F.min(F.col("tokens") / F.col("share"))).first()[0] or 0 for table in shares.values()]
        budget = max(LEAST * total, min(exact))
    taken = rake(cells, {key: cut_lineage(goals(table, min(budget, total)).select(key, "goal")) for key, table in shares.items()})
    for name, key in zip(respects, keys):
        gap = unfilled(taken, shares[key], key)
        log.log(logging.WARNING if gap > CLOSE - 1 else logging.INFO,
                "small values of %s fall short of their targets by %.1f%% of the mixture", name, 100 * gap)
    chances = taken.select(*keys, (F.col("taken") / F.col("tokens")).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(1 << 40)
    return (docs.join(chances, keys, "left").drop(*keys)
            .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0))
            .withColumn("drawn", draw < F.col("probability")))
