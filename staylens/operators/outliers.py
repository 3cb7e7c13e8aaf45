"""Outlier fences, checks, rows and capping.

Fences lie 1.5 ranges beyond the 15th and 85th percentiles.  Exact fences
interpolate linearly between order statistics; approximate fences use
``percentile_approx`` for inputs too large for an exact quantile buffer.  The
fence table has one row per column (a bound fixed by the caller's column
list), so it is broadcast wherever it meets the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import quantiles


def fences(df: DataFrame, cols: list[str], low_q: float = 0.15, high_q: float = 0.85,
           exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """(column, q15, q85, low, up) for each column."""
    if exact:
        found = quantiles(df, cols, [low_q, high_q])
        wide = df.sparkSession.createDataFrame([tuple(found[c] or [None, None] for c in cols)],
                                               ", ".join(f"`{c}` array<double>" for c in cols))
    else:
        wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [low_q, high_q], accuracy).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("column"), F.col(c)[0].alias("q15"), F.col(c)[1].alias("q85"))
               for c in cols]
    long = wide.select(F.explode(F.array(*structs)).alias("x")).select("x.*")
    rng = F.col("q85") - F.col("q15")
    return long.select("column", "q15", "q85", (F.col("q15") - 1.5 * rng).alias("low"),
                       (F.col("q85") + 1.5 * rng).alias("up"))


def values_long(df: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """(key, column, value) with every value as double."""
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("x")).select(key, "x.column", "x.value")


def with_fences(df: DataFrame, cols: list[str], fence_df: DataFrame, key: str = "id") -> DataFrame:
    return values_long(df, cols, key).join(F.broadcast(fence_df), "column", "inner")


def outside(value="value") -> F.Column:
    v = F.col(value)
    return v.isNotNull() & ((v < F.col("low")) | (v > F.col("up")))


def check(df: DataFrame, cols: list[str], fence_df: DataFrame, key: str = "id") -> DataFrame:
    """Whether each column has a value strictly outside its fences, and how many."""
    return (with_fences(df, cols, fence_df, key).groupBy("column")
            .agg(F.count_if(outside()).alias("n_outliers"))
            .select("column", (F.col("n_outliers") > 0).alias("has_outliers"), "n_outliers"))


def rows_outside(df: DataFrame, cols: list[str], fence_df: DataFrame, key: str = "id") -> DataFrame:
    return (with_fences(df, cols, fence_df, key).where(outside())
            .select(key, "column", "value", "low", "up"))


def cap_expr(value="value", low="low", up="up") -> F.Column:
    """Clip to the fences; null stays null (``least``/``greatest`` would not)."""
    v = F.col(value)
    return F.when(v < F.col(low), F.col(low)).when(v > F.col(up), F.col(up)).otherwise(v)


def cap(df: DataFrame, cols: list[str], fence_df: DataFrame, key: str = "id") -> DataFrame:
    return (with_fences(df, cols, fence_df, key)
            .select(key, "column", "value", cap_expr().alias("capped")))


def cap_wide(df: DataFrame, cols: list[str], fence_df: DataFrame) -> DataFrame:
    """Cap columns in place (wide form): the fence row is broadcast once."""
    wide = fence_df.groupBy().pivot("column", cols).agg(
        F.first(F.struct("low", "up")))
    out = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"__f_{c}") for c in cols])))
    for c in cols:
        v = F.col(c).cast("double")
        lo, up = F.col(f"__f_{c}.low"), F.col(f"__f_{c}.up")
        out = out.withColumn(c, F.when(v < lo, lo).when(v > up, up).otherwise(v))
    return out.drop(*[f"__f_{c}" for c in cols])
