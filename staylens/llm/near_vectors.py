"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours.  Lists start from
groups of vectors that lie on the same side of random planes, and improve by
comparing neighbours of neighbours, until an audit against exact answers for some
vectors is satisfied.  A list that is full of near-duplicates is too short to
hold them all.  So whenever vectors are compared, each also keeps a bond to the
smallest id that it reaches over links among them, which joins groups whose lists
name only their own members.  The groups of vectors with full lists are then
compared completely, in blocks that return counts rather than pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components

log = logging.getLogger(__name__)

#: Neighbours kept per vector, and vectors compared together at most, on average.
LIST, TOGETHER = 8, 128

#: Chance that two vectors at the threshold meet in one of the random groupings.
MEET = 0.99

#: Rounds of refinement at most; share of the audited links that must be found.
ROUNDS, RECALL = 8, 0.98

#: Vectors in the audit at first, and at most when few of them have links; how many
#: with links are enough.
AUDITED, AUDITED_MOST, LINKED = 400, 6400, 50

#: Members of a dense group that are compared with one another at a time.
BLOCK = 512


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _bonds(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are linked to others, and the first row each one reaches."""
    rows = np.flatnonzero(near.any(1))
    near = near[np.ix_(rows, rows)]
    first = np.arange(len(rows))
    while len(rows):
        new = np.minimum(first, np.where(near, first, len(rows)).min(1))
        if (new == first).all():
            break
        first = new
    moved = first != np.arange(len(rows))
    return rows[moved], rows[first[moved]]


def _nearest(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def nearest(table: pa.Table) -> pa.Table:
        """The nearest others of each vector in a group; a bond has no cosine."""
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(first)
        if len(ids) < 2:
            return pa.table({"id": ids[:0], "other": ids[:0], "cosine": np.zeros(0)})
        units = _units(table["vector"])
        keep = min(LIST, len(ids) - 1)
        found = []
        for low in range(0, len(ids), 1024):
            cosines = units[low:low + 1024] @ units.T
            rows = np.arange(len(cosines))
            cosines[rows, rows + low] = -2
            best = np.argpartition(-cosines, keep - 1, axis=1)[:, :keep]
            # Summed pair by pair, a cosine is the same to the last bit in every group.
            found.append((best, (units[low:low + 1024, None] * units[best]).sum(2), cosines >= threshold))
        best, cosines, near = (np.concatenate(x) for x in zip(*found))
        bound, to = _bonds(near | near.T)
        return pa.table({"id": np.concatenate([np.repeat(ids, keep), ids[bound]]), "other": np.concatenate([ids[best.ravel()], ids[to]]),
                         "cosine": pa.array([*cosines.ravel().tolist(), *[None] * len(bound)], pa.float64())})

    return nearest


_FOUND = "id long, other long, cosine double"


def _shorten(found: DataFrame) -> DataFrame:
    """The best ``LIST`` neighbours of each vector, and all its bonds."""
    return (found.groupBy("id").agg(F.collect_set(F.struct("cosine", "other")).alias("all"))
            .select("id", F.expr(f"""inline(concat(slice(sort_array(filter(all, x -> x.cosine is not null), false), 1, {LIST}),
                                                   filter(all, x -> x.cosine is null)))""")).select("id", "other", "cosine"))


def _groupings(planes: int, threshold: float) -> int:
    """How many random groupings let a pair at the threshold meet: more with more planes."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** planes
    return 1 if together > MEET else math.ceil(math.log(1 - MEET) / math.log1p(-together))


def _start(vectors: DataFrame, size: int, width: int, threshold: float, turn: int = 0) -> DataFrame:
    """Neighbours among vectors on the same side of random planes, new ones each turn."""
    planes = max(1, math.ceil(math.log2(max(2, size / TOGETHER))))
    starts = _groupings(planes, threshold)
    normals = np.random.default_rng([3, turn]).standard_normal((starts, width, planes))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["vector"]) if len(batch) else np.zeros((0, width))
            for k in range(starts):
                code = (units @ normals[k] > 0) @ (1 << np.arange(planes)) + ((turn * starts + k) << planes)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), batch["id"], batch["vector"]],
                                                 ["side", "id", "vector"])

    return _in_groups(vectors.mapInArrow(sides, "side long, id long, vector array<float>"), "side", 2 * TOGETHER, threshold)


def _in_groups(members: DataFrame, key: str, most: int, threshold: float) -> DataFrame:
    """Compare the members of each group; a large group falls into random parts."""
    parts = members.groupBy(key).agg(F.ceil(F.count("*") / most).alias("parts"))
    return (members.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id", key), F.col("parts")))
            .select(key, "part", "id", "vector").groupBy(key, "part").applyInArrow(_nearest(threshold), _FOUND))


def _refine(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours, in either direction, of each vector with one another."""
    lists = lists.where("cosine is not null")
    both = lists.select(F.col("id").alias("centre"), F.col("other").alias("id")).unionByName(
        lists.select(F.col("other").alias("centre"), "id"))
    return _in_groups(both.distinct().join(vectors, "id"), "centre", TOGETHER, threshold)


def _audit(vectors: DataFrame, threshold: float) -> dict[int, int]:
    """True number of links of some vectors that have any, counted exactly."""
    size = AUDITED
    while True:
        asked = vectors.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()
        ids, units = asked["id"].to_numpy(), _units(asked["vector"])

        def exact(batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, units: np.ndarray = units) -> Iterator[pa.RecordBatch]:
            links = np.zeros(len(ids), np.int64)
            for batch in batches:
                for low in range(0, len(batch), 512):
                    part = batch.slice(low, 512)
                    links += ((units @ _units(part["vector"]).T >= threshold) & (ids[:, None] != part["id"].to_numpy())).sum(1)
            yield pa.RecordBatch.from_pydict({"id": ids[links > 0], "links": links[links > 0]})

        links = vectors.mapInArrow(exact, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")).toArrow()
        if len(links) >= LINKED or len(ids) < size or size >= AUDITED_MOST:
            return dict(zip(links["id"].to_pylist(), links["links"].to_pylist()))
        size *= 4


def _recall(links: DataFrame, true: dict[int, int], most: int | None = None) -> float:
    """Share of the audited vectors' links, up to ``most`` of each, in ``id, links``."""
    if not true:
        return 1.0
    want = {i: min(count, most or count) for i, count in true.items()}
    held = links.where(F.col("id").isin(list(true))).select("id", "links").toArrow()
    return sum(min(count, want[i]) for i, count in zip(held["id"].to_pylist(), held["links"].to_pylist())) / sum(want.values())


def _count_block(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """Links of the asking vectors to the other vectors of a block."""
        asks = table["asks"].to_numpy()
        ids, units = table["id"].to_numpy(), _units(table["vector"])
        near = (units[asks] @ units[~asks].T >= threshold) & (ids[asks][:, None] != ids[~asks])
        return pa.table({"id": ids[asks], "links": near.sum(1)})

    return count


def _dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links inside each component, counted block against block."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.explode(F.expr("sequence(0, blocks - 1)"))
    met = (placed.select("component", F.col("block").alias("row"), every.alias("column"), F.lit(True).alias("asks"), "id", "vector")
           .unionByName(placed.select("component", every.alias("row"), F.col("block").alias("column"),
                                      F.lit(False).alias("asks"), "id", "vector")))
    return (met.groupBy("component", "row", "column").applyInArrow(_count_block(threshold), "id long, links long")
            .groupBy("id").agg(F.sum("links").alias("links")))


def _linked(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Number of links and component of each vector with links."""
    near = lists.where(F.col("cosine") >= threshold)
    parts = components(lists.where((F.col("cosine") >= threshold) | F.col("cosine").isNull())
                       .select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = (near.select("id", "other").unionByName(near.select(F.col("other").alias("id"), F.col("id").alias("other")))
             .distinct().groupBy("id").agg(F.count("*").alias("listed")))
    full = (near.groupBy("id").count().where(F.col("count") >= LIST).join(parts, F.col("id") == F.col("node"))
            .select("component").distinct())
    dense = _dense_links(parts.join(full, "component").join(vectors, F.col("node") == F.col("id"))
                         .select("component", "id", "vector"), threshold)
    return (links.join(parts.withColumnRenamed("node", "id"), "id").join(dense, "id", "left")
            .select("id", F.coalesce("links", "listed").alias("links"), "component"))


def near_vectors(table: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches the threshold, whatever their labels.

    ``table`` needs ``vec_id`` (long) and ``embedding`` (array of float).  Returns
    one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (it is that smallest one).

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, and neither do rows without an id or vectors of another length than
    most.  Equal vectors under different ids link like any others; a row that
    repeats another's id and vector adds no link.  The search is approximate: see
    ``RECALL``.  An empty table gives an empty result.
    """
    table = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
    sound = F.expr("""id is not null and vector is not null
        and forall(vector, x -> coalesce(not isnan(x) and abs(x) < float('infinity'), false)) and exists(vector, x -> x <> 0)""")
    usable = cut_lineage(table.where(sound).dropDuplicates(["id"]))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    blank = table.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                         F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if width is None:
        return blank
    vectors = usable.where(F.size("vector") == width["width"])
    true = _audit(vectors, threshold)
    size = width["count"], width["width"]
    lists = cut_lineage(_shorten(_start(vectors, *size, threshold)))
    for turn in range(1, ROUNDS + 1):
        lists = cut_lineage(_shorten(lists.unionByName(_refine(lists, vectors, threshold))))
        found = _recall(lists.where(F.col("cosine") >= threshold).groupBy("id").agg(F.count("*").alias("links")), true, LIST)
        log.info("round %d: lists hold %.3f of the audited links", turn, found)
        if found >= RECALL and turn > 1:
            result = cut_lineage(_linked(lists, vectors, threshold))
            found = _recall(result, true)
            if found >= RECALL:
                break
        if found < RECALL:
            lists = cut_lineage(_shorten(lists.unionByName(_start(vectors, *size, threshold, turn))))
    else:
        result = cut_lineage(_linked(lists, vectors, threshold))
        log.warning("%.3f of the audited links found after %d rounds", _recall(result, true), ROUNDS)
    return table.select("id").join(result, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
