"""Profiling, outlier and scaling jobs over the listings (and reviews).

Profiles that describe the table "as stored" read it without removing
repeated rows; attribute-level jobs read each listing once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.listing_attrs import AMENITY_PHRASES, EXPLORATORY_AMENITIES, property_group
from ..functions.parse import parse_money
from ..functions.scores import GENERAL_SCORE_WEIGHTS_EXPLORATORY, general_score
from ..operators import encode, outliers
from ..operators import profile as prof
from ..operators.fill import fill_cascade
from ..sources import tables
from ..sources.schemas import LISTINGS_RAW
from .listing_values import CASCADE_LEVELS, LISTINGS_ONCE_SQL, PRICE_SQL

# Numeric listing attributes that are standardised, scaled and fenced.
ATTRIBUTE_COLUMNS = ["accommodates", "bedrooms", "beds", "minimum_nights", "maximum_nights",
                     "availability_30", "availability_365", "number_of_reviews",
                     "reviews_per_month"]
FENCE_COLUMNS = ATTRIBUTE_COLUMNS + ["price"]
CORRELATION_COLUMNS = ["price", "accommodates", "bedrooms", "beds", "minimum_nights",
                       "availability_365", "number_of_reviews", "reviews_per_month",
                       "review_scores_rating"]
SPREAD_CATEGORIES = ["room_type", "neighbourhood_cleansed", "instant_bookable", "host_is_superhost"]

_NUMERIC = {"bigint", "double"}
_LISTING_TYPES = {f.name: f.dataType.simpleString() for f in LISTINGS_RAW.fields}


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listings(spark, data_dir).withColumn("price", parse_money("price"))


def _q(c: str) -> str:
    return f'"{c}"'


# ---------------------------------------------------------------- overview and summaries

def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, stored type and null count of every listings column."""
    return prof.overview(tables.listings_as_stored(spark, data_dir))


COLUMN_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count(*) AS rows, count(*) - count({_q(c)}) AS nulls "
    f"FROM listings" for c, t in _LISTING_TYPES.items())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return prof.describe(tables.listings_as_stored(spark, data_dir))


def _summary_sql(table: str, c: str, with_table: bool = False) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    head = f"'{table}' AS \"table\", " if with_table else ""
    quart = (f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
             f"quantile_cont({x}, 0.75) AS q75")
    if with_table:
        return (f"SELECT {head}'{c}' AS \"column\", count({x}) AS n, min({x}) AS min, max({x}) AS max, "
                f"avg({x}) AS mean, {quart} FROM {table}")
    return (f"SELECT '{c}' AS \"column\", count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, {quart}, max({x}) AS max FROM {table}")


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    _summary_sql("listings", c) for c, t in _LISTING_TYPES.items() if t in _NUMERIC)


def numeric_summary_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Exact n, min, max and mean with approximate quartiles (rank error at
    most 1/accuracy of n), for listings and reviews, in one scan per table."""
    parts = []
    for name, df in [("listings", tables.listings_as_stored(spark, data_dir)),
                     ("reviews", tables.reviews_as_stored(spark, data_dir))]:
        d = prof.describe(df, exact=False, accuracy=accuracy)
        parts.append(d.select(F.lit(name).alias("table"), "column", "n", "min", "max", "mean",
                              "q25", "q50", "q75"))
    return parts[0].unionByName(parts[1])


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and exact number of distinct non-null values per column."""
    return prof.distinct_counts(tables.listings_as_stored(spark, data_dir))


DISTINCT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count(DISTINCT {_q(c)}) AS \"distinct\" FROM listings"
    for c, t in _LISTING_TYPES.items())


def distinct_value_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, exact for small counts)
    for every listings and reviews column."""
    parts = []
    for name, df in [("listings", tables.listings_as_stored(spark, data_dir)),
                     ("reviews", tables.reviews_as_stored(spark, data_dir))]:
        parts.append(prof.approx_distinct_counts(df).select(F.lit(name).alias("table"), "*"))
    return parts[0].unionByName(parts[1])


def column_roles(spark: SparkSession, data_dir: str, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role of every listings column: categorical, numeric or high-cardinality."""
    return prof.column_roles(distinct_value_counts(spark, data_dir), cat_th, car_th)


COLUMN_ROLES_SQL = f"""
SELECT "column",
  CASE WHEN data_type = 'string' AND "distinct" > 20 THEN 'high_cardinality'
       WHEN data_type = 'string' THEN 'categorical'
       WHEN "distinct" < 10 THEN 'categorical' ELSE 'numeric' END AS role,
  "distinct"
FROM ({DISTINCT_VALUE_COUNTS_SQL})
"""


def missing_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with nulls, their count and percentage, most missing first."""
    return prof.missing_values(tables.listings_as_stored(spark, data_dir))


MISSING_VALUES_TABLE_SQL = f"""
SELECT "column", nulls AS n_miss, round_even(100.0 * nulls / rows, 2) AS ratio
FROM ({COLUMN_OVERVIEW_SQL}) WHERE nulls > 0
"""


def level_frequencies(spark: SparkSession, data_dir: str, column: str = "property_type",
                      rare_below: int = 11) -> DataFrame:
    """Frequency and share of each level; rare levels marked."""
    return prof.level_frequencies(tables.listings(spark, data_dir), column, rare_below)


LEVEL_FREQUENCIES_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}),
c AS (SELECT property_type AS level, count(*) AS n FROM l WHERE property_type IS NOT NULL GROUP BY 1)
SELECT level, n, n / sum(n) OVER () AS share, n < 11 AS rare FROM c
"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and exact repeats of earlier rows, for listings and reviews."""
    return prof.duplicate_rows(tables.listings_as_stored(spark, data_dir), "listings").unionByName(
        prof.duplicate_rows(tables.reviews_as_stored(spark, data_dir), "reviews"))


DUPLICATE_ROW_COUNT_SQL = """
SELECT 'listings' AS "table", (SELECT count(*) FROM listings) AS rows,
       (SELECT count(*) FROM listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS duplicate_rows
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM reviews),
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
"""


# ---------------------------------------------------------------- correlations, histogram, spreads

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of price and the main attributes."""
    return prof.correlations(_priced(spark, data_dir), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = f"""
WITH l AS (SELECT * REPLACE ({PRICE_SQL} AS price) FROM ({LISTINGS_ONCE_SQL}))
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n, "
    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
    f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM l"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Counts of parsed prices in equal-width bins from min to max."""
    return prof.histogram(_priced(spark, data_dir), "price", bins)


PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {PRICE_SQL} AS v FROM ({LISTINGS_ONCE_SQL})),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 100.0 AS w FROM v WHERE v IS NOT NULL),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 100) END AS bin
      FROM v, r WHERE v IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM (SELECT range AS bin FROM range(1, 101)) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


def price_spread_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of price per level of several categorical columns."""
    return prof.spread_by_category(_priced(spark, data_dir), SPREAD_CATEGORIES, "price")


PRICE_SPREAD_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT * REPLACE ({PRICE_SQL} AS price) FROM ({LISTINGS_ONCE_SQL})),
u AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS level, price AS v FROM l" for c in SPREAD_CATEGORIES)}),
q AS (SELECT col, level, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM u GROUP BY col, level),
w AS (SELECT q.col, q.level,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker
      FROM q JOIN u ON u.col = q.col AND u.level IS NOT DISTINCT FROM q.level GROUP BY q.col, q.level)
SELECT q.col AS "column", q.level, n, q1, median, q3, low_whisker, high_whisker
FROM q LEFT JOIN w ON q.col = w.col AND q.level IS NOT DISTINCT FROM w.level
"""


# ---------------------------------------------------------------- outliers

def _fence_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _priced(spark, data_dir)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 15th/85th percentile fences of the numeric attributes and price."""
    return outliers.fences(_fence_input(spark, data_dir), FENCE_COLUMNS)


_PRICED_ONCE_SQL = f"SELECT * REPLACE ({PRICE_SQL} AS price) FROM ({LISTINGS_ONCE_SQL})"

OUTLIER_FENCES_SQL = f"""
WITH l AS ({_PRICED_ONCE_SQL}),
q AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, quantile_cont(CAST({c} AS DOUBLE), 0.15) AS q15, quantile_cont(CAST({c} AS DOUBLE), 0.85) AS q85 FROM l" for c in FENCE_COLUMNS)})
SELECT col AS "column", q15, q85, q15 - 1.5 * (q85 - q15) AS low, q85 + 1.5 * (q85 - q15) AS up FROM q
"""


def outlier_fences_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Fences from approximate percentiles, for inputs too large for exact ones."""
    return outliers.fences(_fence_input(spark, data_dir), FENCE_COLUMNS, exact=False,
                           accuracy=accuracy)


def outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each attribute has values strictly outside its fences, and how many."""
    df = _fence_input(spark, data_dir)
    return outliers.check(df, FENCE_COLUMNS, outliers.fences(df, FENCE_COLUMNS))


_LONG_SQL = f"""
l AS ({_PRICED_ONCE_SQL}),
v AS ({' UNION ALL '.join(f"SELECT id, '{c}' AS col, CAST({c} AS DOUBLE) AS value FROM l" for c in FENCE_COLUMNS)}),
f AS (SELECT "column" AS col, low, up FROM ({OUTLIER_FENCES_SQL})),
j AS (SELECT v.*, f.low, f.up FROM v JOIN f USING (col))"""

OUTLIER_CHECK_SQL = f"""
WITH {_LONG_SQL}
SELECT col AS "column", count(*) FILTER (WHERE value < low OR value > up) > 0 AS has_outliers,
       count(*) FILTER (WHERE value < low OR value > up) AS n_outliers
FROM j GROUP BY col
"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value strictly outside its column's fences, with the fences."""
    df = _fence_input(spark, data_dir)
    return outliers.rows_outside(df, FENCE_COLUMNS, outliers.fences(df, FENCE_COLUMNS))


OUTLIER_ROWS_SQL = f"""
WITH {_LONG_SQL}
SELECT id, col AS "column", value, low, up FROM j WHERE value < low OR value > up
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute value clipped to its fences (nulls stay null)."""
    df = _fence_input(spark, data_dir)
    return outliers.cap(df, FENCE_COLUMNS, outliers.fences(df, FENCE_COLUMNS))


CAP_OUTLIERS_SQL = f"""
WITH {_LONG_SQL}
SELECT id, col AS "column", value,
       CASE WHEN value < low THEN low WHEN value > up THEN up ELSE value END AS capped
FROM j
"""


# ---------------------------------------------------------------- fills and scaling

def quick_missing_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values for columns with nulls: mode for low-cardinality text,
    median for numbers; id and price are left alone."""
    return encode.simple_fills(tables.listings(spark, data_dir))


def _imputation_sql() -> str:
    parts = []
    for c, t in _LISTING_TYPES.items():
        if c in ("id", "price"):
            continue
        if t == "string":
            parts.append(
                f"SELECT '{c}' AS \"column\", 'mode' AS method, "
                f"(SELECT {_q(c)} FROM l WHERE {_q(c)} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS fill_text, "
                f"CAST(NULL AS DOUBLE) AS fill_number FROM l "
                f"HAVING count(*) > count({_q(c)}) AND count(DISTINCT {_q(c)}) + 1 <= 20")
        else:
            parts.append(
                f"SELECT '{c}', 'median', CAST(NULL AS VARCHAR), median(CAST({_q(c)} AS DOUBLE)) FROM l "
                f"HAVING count(*) > count({_q(c)})")
    return f"WITH l AS ({LISTINGS_ONCE_SQL})\n" + "\nUNION ALL\n".join(parts)


QUICK_MISSING_IMPUTATION_SQL = _imputation_sql()


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the numeric attributes, one row per (id, column)."""
    return encode.standardize_long(tables.listings(spark, data_dir), ATTRIBUTE_COLUMNS)


STANDARDIZED_FEATURES_SQL = f"WITH l AS ({LISTINGS_ONCE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS \"column\", CASE WHEN {c} IS NULL THEN NULL "
    f"WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z FROM l" for c in ATTRIBUTE_COLUMNS)


def min_max_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric attributes and the parsed price scaled to [0, 1]."""
    return encode.min_max_long(_priced(spark, data_dir), FENCE_COLUMNS)


MIN_MAX_FEATURES_SQL = f"WITH l AS ({_PRICED_ONCE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS \"column\", CASE WHEN {c} IS NULL THEN NULL "
    f"WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS scaled FROM l"
    for c in FENCE_COLUMNS)


def binary_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-level text column encoded 0/1 in code-point order."""
    df = tables.listings(spark, data_dir)
    return encode.binary_codes_long(df, encode.binary_text_columns(df))


BINARY_LABEL_ENCODING_SQL = f"WITH l AS ({LISTINGS_ONCE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS \"column\", CAST(CASE WHEN {_q(c)} IS NULL THEN NULL "
    f"WHEN {_q(c)} = max({_q(c)}) OVER () THEN 1 ELSE 0 END AS INTEGER) AS code FROM l "
    f"WHERE (SELECT count(DISTINCT {_q(c)}) FROM l) = 2"
    for c, t in _LISTING_TYPES.items() if t == "string")


def one_hot_levels(spark: SparkSession, data_dir: str, column: str = "room_type") -> DataFrame:
    """Indicators for every level of a categorical column but the first."""
    df = tables.listings(spark, data_dir)
    return encode.one_hot_long(df, column, encode.sorted_levels(df, column))


ONE_HOT_LEVELS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}),
v AS (SELECT DISTINCT room_type AS lv FROM l WHERE room_type IS NOT NULL ORDER BY lv OFFSET 1)
SELECT id, 'room_type_' || lv AS feature, CAST(coalesce(room_type = lv, false) AS INTEGER) AS value
FROM l CROSS JOIN v
"""


# ---------------------------------------------------------------- exploratory report

PROFILE_SCHEMA = "section string, column string, level string, metric string, value double"


def _long_report(df: DataFrame, section: str, column: str, level: str | None,
                 metrics: list[str]) -> DataFrame:
    lv = F.col(level).cast("string") if level else F.lit(None).cast("string")
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), F.col(column).cast("string").alias("column"),
                     lv.alias("level"), F.explode(F.array(*structs)).alias("x")
                     ).select("section", "column", "level", "x.metric", "x.value")


def listings_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory profile in one long table: overview, missing values,
    outlier counts before and after capping, group means with the price-fill
    cascade, correlations and price spreads, plus the exploratory variant of
    the feature build (six amenities, 0.3/0.3/0.4 general score, boats apart).
    """
    stored = tables.listings_as_stored(spark, data_dir)
    once = _priced(spark, data_dir)
    parts = [_long_report(prof.overview(stored), "overview", "column", None, ["rows", "nulls"]),
             _long_report(prof.missing_values(stored), "missing", "column", None, ["n_miss", "ratio"])]
    f = outliers.fences(once, FENCE_COLUMNS)
    parts.append(_long_report(outliers.check(once, FENCE_COLUMNS, f), "outliers_before", "column", None,
                              ["n_outliers"]))
    capped = outliers.cap_wide(once, FENCE_COLUMNS, f)
    parts.append(_long_report(outliers.check(capped, FENCE_COLUMNS, f), "outliers_after", "column", None,
                              ["n_outliers"]))
    variant = (once.withColumn("property_group", property_group(boats_apart=True))
               .withColumns({n: F.coalesce(F.col("amenities").contains(AMENITY_PHRASES[n]), F.lit(False))
                             .cast("double") for n in EXPLORATORY_AMENITIES})
               .withColumn("general_score", general_score(GENERAL_SCORE_WEIGHTS_EXPLORATORY)))
    filled = fill_cascade(variant, "price", CASCADE_LEVELS, out="price_filled", level_col="fill_level")
    parts.append(_long_report(
        filled.groupBy("property_group").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg("price_filled").alias("mean_price"),
                                             F.avg("general_score").alias("mean_general_score"),
                                             *[F.avg(n).alias(f"share_{n}") for n in EXPLORATORY_AMENITIES]),
        "group_means", "property_group", None,
        ["n", "mean_price", "mean_general_score"] + [f"share_{n}" for n in EXPLORATORY_AMENITIES]))
    parts.append(_long_report(prof.correlations(once, CORRELATION_COLUMNS), "correlation", "col_a", "col_b",
                              ["n", "r"]))
    parts.append(_long_report(prof.spread_by_category(once, SPREAD_CATEGORIES, "price"), "price_spread",
                              "column", "level", ["n", "q1", "median", "q3", "low_whisker", "high_whisker"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
