"""Whiten embeddings: uncorrelated components of equal spread, largest first.

Entries are first rounded down to a grid, so that sums are exact whatever the order
of rows.  Spark counts every distinct vector once and adds up sums and covariance
task by task; only these small tables reach the driver, where the eigenvectors are
found.  A second pass over the same vectors measures how white the result is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .contour import largest_eigenpairs

#: Steps of the grid per unit, and the offset that makes usual entries positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries from here on count as not finite: their grid values leave exact arithmetic.
TOO_LARGE = float(1 << 40)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _position_sums(rows: DataFrame, column: str) -> np.ndarray:
    """Add up lists position by position."""
    sums = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r["total"] for r in sorted(sums)])


def _covariance(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the vectors' coordinates along ``axes``, centred before multiplying."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            centred = (_matrix(batch["x"]) - mean) @ axes
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    total = _position_sums(vectors.select("x").mapInArrow(partial, "products array<double>"), "products")
    return total.reshape((axes.shape[1],) * 2) / count


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of every vector along the ``components`` directions of largest spread.

    ``embeddings`` needs ``vec_id`` and ``embedding``.  Vectors that are null or empty
    or hold null, non-finite or huge entries are left out; repeated rows are each
    returned.  Returns ``vec_id, component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (n squared times the squared distance from the mean, exact; null if
    beyond a long), ``whitened``, ``explained`` (the component's share of all
    spread) and ``identity_error`` (the largest entry in which the covariance of
    the whitened vectors departs from the identity).

    Directions without spread have no component.  If vectors differ in length, the
    most frequent length among the distinct ones is used (of equally frequent ones
    the largest), and the others are returned with null figures.
    """
    spark = embeddings.sparkSession
    # Null and NaN entries fail this test too.
    usable = embeddings.where(F.forall("embedding", lambda c: F.abs(c.cast("double")) < TOO_LARGE) & (F.size("embedding") > 0))
    rows = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET).alias("x"))
    distinct = cut_lineage(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    length, n = lengths["length"], lengths["count"]
    fit = distinct.where(F.size("x") == length)
    sums = _position_sums(fit, "x")
    mean = sums / n
    spread = _covariance(fit, mean, np.eye(length), n)
    values, axes = largest_eigenpairs(spread, components)
    axes = axes / np.sqrt(values)
    if not len(values):
        return spark.createDataFrame([], schema)
    error = float(np.abs(_covariance(fit, mean, axes, n) - np.eye(len(values))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            rough = ((n * (x - mean)) ** 2).sum(axis=1)
            exact = ((n * x - sums) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(exact, mask=rough > 2.0 ** 62),
                 pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))], ["vec_id", "deviation", "coordinates"])

    placed = (rows.where(F.size("x") == length)
              .mapInArrow(coordinates, "vec_id long, deviation long, coordinates array<double>")
              .select("vec_id", "deviation", F.posexplode("coordinates").alias("place", "whitened")))
    others = (rows.where(F.size("x") != length)
              .select("vec_id", F.explode(F.sequence(F.lit(0), F.lit(len(values) - 1))).alias("place")))
    shares = F.array(*(F.lit(float(v / np.trace(spread))) for v in values))
    return (placed.unionByName(others, allowMissingColumns=True)
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
