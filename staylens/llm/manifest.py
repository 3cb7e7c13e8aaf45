"""Merkle manifest of a table: one digest that vouches for every row.

The digests of a group's rows, in order, are the leaves of a tree in which each
node is the sha256 of up to eight neighbours.  The roots of all groups, ordered by
group, are the leaves of one more tree, and its root stands for the whole table.

Only every third level is stored.  To prove a row, the aligned subtree above it is
worked out again from the stored nodes, its siblings are read off, and the rest is
thrown away.  A subtree has at most 512 stored nodes, so neither a large group nor
a large table ever meets in one task.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Children of a node, and levels from one stored level to the next.
FANOUT, STORED_EVERY = 8, 3

#: What a proof holds for each level: digests left and right of the row's own node.
PROOF = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """Stored levels of the groups' trees and of the tree above them, leaves first."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None
    fanout: int
    stored_every: int


def row_digest(*columns: Column) -> Column:
    """Digest of a row: ``-`` for a null, else the value after its length in bytes."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add every row's ``index`` within its ``tree``, and the tree's ``size``.

    Rows are sorted over all tasks; only the row counts of each task and tree are
    added up, so a tree may be as large as the table.
    """
    order = ["tree", *order, "_tie"]
    # Sorting looks at its input twice, so the digests are stored before it.
    stored = cut_lineage(leaves.withColumn("_tie", F.monotonically_increasing_id()))
    ranked = cut_lineage(stored.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie"))
    ranked = (ranked.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_row", 33)))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = (ranked.groupBy("tree", "_part").agg(F.count("*").alias("rows"), F.min("_row").alias("first"))
            .select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("_shift"),
                    F.sum("rows").over(tree).alias("size")))
    return (ranked.join(runs, ["tree", "_part"])
            .withColumn("index", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def _subtree(nodes: pa.Table, fanout: int, levels: int) -> list[list[str]]:
    """All levels of a subtree, from its stored nodes, given in order, to its top."""
    found, size = [nodes["digest"].to_pylist()], nodes["size"][0].as_py()
    for _ in range(levels):
        if size == 1:  # the whole tree has one node left
            break
        below = found[-1]
        found.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
        size = -(-size // fanout)
    return found


def _in_blocks(nodes: DataFrame, span: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("index") / span))


def _next_stored(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The stored level above ``nodes``."""
    span = fanout ** levels

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        return pa.table({"tree": block["tree"][:1], "index": block["block"][:1],
                         "size": pa.array([-(-block["size"][0].as_py() // span)], pa.int64()),
                         "digest": _subtree(block, fanout, levels)[-1]})

    return (_in_blocks(nodes.select("tree", "index", "size", "digest"), span).groupBy("tree", "block")
            .applyInArrow(top, "tree string, index long, size long, digest string"))


def _store(nodes: DataFrame, folder: str, fanout: int, levels: int) -> list[DataFrame]:
    """Write ``nodes`` and the stored levels above, until each tree has one node."""
    stored: list[DataFrame] = []
    while True:
        path = f"{folder}/level-{len(stored) * levels}"
        nodes.write.parquet(path)
        stored.append(nodes.sparkSession.read.parquet(path))
        if (stored[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return stored
        nodes = _next_stored(stored[-1], fanout, levels)


def build_manifest(leaves: DataFrame, order: list[str], folder: str, fanout: int = FANOUT,
                   stored_every: int = STORED_EVERY) -> Manifest:
    """Build the trees over ``leaves`` and store them below ``folder``.

    ``leaves`` has ``tree``, the name of a row's group (null and text order as in
    Spark, null first), ``digest``, the ``order`` columns and any others, which
    stay with the leaves.  Rows alike in ``order`` are ordered by digest, so
    repeated rows give the same root in any row order.  An empty table has no root.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    groups = _store(_numbered(named, [*order, "digest"]), f"{folder}/groups", fanout, stored_every)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _store(_numbered(roots, ["group"]), f"{folder}/top", fanout, stored_every)
    root = top[-1].select("digest").first()
    return Manifest(groups, top, root and root["digest"], fanout, stored_every)


def _prove(nodes: DataFrame, above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add to each node its ``proof``, given the proofs of the stored level above."""
    def siblings(block: pa.Table, tail: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        rest = tail["proof"][0].as_py() if len(tail) else []
        proofs = []
        below = _subtree(block, fanout, levels)[:-1] if len(block) else []
        for at in range(len(block)):
            own = []
            for level in below:
                start = at - at % fanout
                own.append({"left": "".join(level[start:at]), "right": "".join(level[at + 1:start + fanout])})
                at //= fanout
            proofs.append(own + rest)
        return block.drop_columns(["block"]).append_column("proof", pa.array(proofs, tail.schema.field("proof").type))

    blocks = _in_blocks(nodes, fanout ** levels)
    above = above.select("tree", F.col("index").alias("block"), "proof")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return (blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(siblings, f"{schema}, proof {PROOF}"))


def prove_rows(manifest: Manifest) -> DataFrame:
    """All leaves with their columns, the group's root ``subroot`` and their ``proof``.

    A proof lists, from the leaf's level up to the root, what stands left and right
    of the row's own node; both are empty where that node has no siblings.
    """
    spark = manifest.groups[0].sparkSession
    proofs = spark.createDataFrame([("", 0, [])], f"tree string, index long, proof {PROOF}")
    for level in reversed(manifest.top):
        proofs = _prove(level, proofs, manifest.fanout, manifest.stored_every)
    proofs = proofs.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("index"), "proof")
    roots = manifest.groups[-1].select("tree", F.col("digest").alias("subroot"))
    for level in reversed(manifest.groups):
        level = level.join(roots, "tree") if level is manifest.groups[0] else level
        proofs = _prove(level, proofs, manifest.fanout, manifest.stored_every)
    return proofs.drop("tree", "index", "size")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
