"""Keep or drop listed rows of a wide table without shuffling all of it.

A bit map of fixed size (2 MB) goes to every task.  Rows whose bit is not set are
certainly not listed and stay where they are; only the others, with their long
texts, take part in the join that decides exactly.  With very many listed rows
the map sorts out fewer, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the map, and in one row of it.
MAP_BITS, ROW_BITS = 1 << 24, 1 << 15


def _split(table: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Add ``_maybe``: false where the hashed key is surely not in ``listed``,
    a table with one long column of hashed keys."""
    name = listed.columns[0]
    bits = (listed.groupBy(F.floor(F.pmod(name, F.lit(MAP_BITS)) / ROW_BITS).alias("_part"))
            .agg(F.bitmap_construct_agg(F.pmod(name, F.lit(ROW_BITS))).alias("_bits")))
    bit = F.pmod(key, F.lit(ROW_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (table.join(F.broadcast(bits), F.floor(F.pmod(key, F.lit(MAP_BITS)) / ROW_BITS) == F.col("_part"), "left")
            .withColumn("_maybe", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("_part", "_bits"))


def maybe_listed(table: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """All rows whose hashed key is listed, and few others."""
    return _split(table, key, listed).where("_maybe").drop("_maybe")


def without(table: DataFrame, name: str, unwanted: DataFrame) -> DataFrame:
    """Rows whose ``name`` is not in ``unwanted``, a table with that one column.

    Rows with a null there stay.
    """
    split = _split(table, F.xxhash64(name), unwanted.select(F.xxhash64(name).alias("hashed")))
    return (split.where("not _maybe").drop("_maybe")
            .unionByName(split.where("_maybe").drop("_maybe").join(unwanted, name, "left_anti")))
