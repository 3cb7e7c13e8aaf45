"""Table profiling: overviews, summaries, distinct counts, roles and fences.

Every statistic of one stage over all columns comes from a single
``agg`` (one scan, one small result), then ``unpivot`` turns the one wide row
into one row per column.  Only these per-column statistics ever reach the
driver, and only where a later step's schema depends on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import quantiles

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _wide_to_long(row_df: DataFrame, prefix_cols: dict[str, list[str]], name: str = "column") -> DataFrame:
    """Turn one wide row of ``<stat>__<column>`` fields into one row per column."""
    stats = list(prefix_cols)
    cols = prefix_cols[stats[0]]
    structs = [F.struct(F.lit(c).alias(name), *[F.col(f"{s}__{c}").alias(s) for s in stats])
               for c in cols]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def overview(df: DataFrame) -> DataFrame:
    """Row count, stored type and null count of every column (one scan)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in cols]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = wide.select("*", *[F.lit(types[c]).alias(f"data_type__{c}") for c in cols],
                       *[F.col("__rows").alias(f"rows__{c}") for c in cols])
    return _wide_to_long(wide, {"data_type": cols, "rows": cols, "nulls": cols})


def describe(df: DataFrame, cols: list[str] | None = None, exact: bool = True,
             accuracy: int = 10000) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max per numeric column.

    ``exact`` quartiles interpolate linearly between order statistics; otherwise
    ``percentile_approx`` returns actual values within 1/accuracy in rank.
    """
    cols = cols or numeric_columns(df)
    quartiles = quantiles(df, cols, [0.25, 0.5, 0.75]) if exact else {}
    aggs: list[Column] = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (F.any_value(F.lit(quartiles[c]).cast("array<double>")) if quartiles.get(c)
             else F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy))
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"stddev__{c}"), F.min(x).alias(f"min__{c}"),
                 q.alias(f"__q__{c}"), F.max(x).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col(f"__q__{c}")[i].alias(f"{name}__{c}")
                              for c in cols for i, name in enumerate(["q25", "q50", "q75"])])
    stats = ["n", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    return _wide_to_long(wide, {s: cols for s in stats})


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column, with its type.

    Each column is read by itself and repeated values are dropped before they are
    shuffled, so no row is copied for every column.
    """
    types = dict(df.dtypes)
    counted = [df.select(c).where(F.col(c).isNotNull()).distinct()
               .agg(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"), F.count("*").alias("distinct"))
               for c in cols or df.columns]
    return reduce(DataFrame.unionAll, counted)


def approx_distinct_counts(df: DataFrame, cols: list[str] | None = None, lg_k: int = 14,
                           exact_below: int = 200) -> DataFrame:
    """Distinct counts from mergeable HyperLogLog sketches in one pass
    (relative standard error about 1.04 / 2^(lg_k/2), 0.8% for lg_k 14),
    made exact for small counts.

    Doubles are sketched through their text form (the sketch takes integers,
    text and bytes).  Columns estimated below ``exact_below`` are recounted
    exactly with ``collect_set``, whose size is bounded by that estimate.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)

    def sketched(c: str) -> Column:
        x = F.col(c)
        if types[c] not in ("bigint", "int", "string", "binary"):
            x = x.cast("string")
        return F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_k))

    est = df.agg(*[sketched(c).alias(c) for c in cols]).first()
    small = [c for c in cols if est[c] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.size(F.collect_set(F.col(c))).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    spark = df.sparkSession
    rows = [(c, int(exact.get(c, est[c]))) for c in cols]
    return spark.createDataFrame(rows, "column string, approx_distinct bigint")


def column_roles(distinct: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role per column from its type and distinct count."""
    d = F.col("distinct")
    is_string = F.col("data_type") == "string"
    role = (F.when(is_string & (d > car_th), "high_cardinality")
            .when(is_string, "categorical")
            .when(d < cat_th, "categorical")
            .otherwise("numeric"))
    return distinct.select("column", role.alias("role"), "distinct")


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with nulls, their null count and percentage (2 places, half-even)."""
    ov = overview(df)
    return (ov.where(F.col("nulls") > 0)
            .select("column", F.col("nulls").alias("n_miss"),
                    F.bround(F.col("nulls") * 100.0 / F.col("rows"), 2).alias("ratio"))
            .orderBy(F.col("n_miss").desc(), "column"))


def level_frequencies(df: DataFrame, column: str, rare_below: int = 11) -> DataFrame:
    """Count and share of each non-null level; levels seen < rare_below are rare."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("level")) \
        .agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("level", "n", (F.col("n") / F.col("total")).alias("share"),
                    (F.col("n") < rare_below).alias("rare")))


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Stored rows and rows repeating an earlier row (null equals null)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(F.lit(table).alias("table"), F.sum("c").cast("long").alias("rows"),
                       (F.sum("c") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    ``regr_*`` aggregates skip rows with a null in either argument; a constant
    column or fewer than two rows divides by zero, which gives null.
    """
    aggs = []
    for a in cols:
        for b in cols:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            key = f"{a}__{b}"
            aggs += [F.regr_count(y, x).alias(f"n__{key}"), F.regr_sxy(y, x).alias(f"sxy__{key}"),
                     F.regr_sxx(y, x).alias(f"sxx__{key}"), F.regr_syy(y, x).alias(f"syy__{key}")]
    wide = df.agg(*aggs)
    structs = []
    for a in cols:
        for b in cols:
            key = f"{a}__{b}"
            r = F.try_divide(F.col(f"sxy__{key}"),
                             F.sqrt(F.col(f"sxx__{key}") * F.col(f"syy__{key}")))
            r = F.when((F.col(f"sxx__{key}") > 0) & (F.col(f"syy__{key}") > 0), r)
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"n__{key}").cast("long").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; empty bins kept.

    The bin list is generated from the bin count (bounded), and the maximum
    falls into the last bin.
    """
    v = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = v.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def spread_by_category(df: DataFrame, cats: list[str], value: str) -> DataFrame:
    """Box-plot numbers of ``value`` per level of each category column.

    The listings are unpivoted to (column, level, value); quartiles come from
    one grouped aggregate and the whiskers from a second pass against them.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"),
                 F.col(value).cast("double").alias("v")) for c in cats])).alias("x")).select("x.*")
    q = long.groupBy("column", "level").agg(
        F.count("v").alias("n"), F.percentile("v", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("column", "level", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(F.col("column").alias("f_column"), F.col("level").alias("f_level"),
                      (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    cond = (F.col("column") == F.col("f_column")) & F.col("level").eqNullSafe(F.col("f_level"))
    w = (long.join(fences, cond, "inner")
         .groupBy("f_column", "f_level")
         .agg(F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("low_whisker"),
              F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("high_whisker")))
    cond2 = (F.col("column") == F.col("f_column")) & F.col("level").eqNullSafe(F.col("f_level"))
    return (q.join(w, cond2, "left")
            .select("column", "level", "n", "q1", "median", "q3", "low_whisker", "high_whisker"))
