"""Per-listing typed and derived values.

Every job here is a projection of the listings (each id once) through column
expressions: no shuffle beyond the one that removes repeated rows, except the
price fills, which join one small aggregate back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import listing_attrs as la
from ..functions.parse import (DEFAULT_AS_OF, capacity, flag_is_true, nightly_price,
                               parse_date, parse_money, review_count, tenure_years)
from ..functions.scores import GENERAL_SCORE_WEIGHTS, general_score as general_score_expr
from ..functions.text import description_text, word_tokens
from ..operators.fill import fill_cascade, fill_group_mean
from ..sources import tables

LISTINGS_ONCE_SQL = "SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id) = 1"
PRICE_SQL = "TRY_CAST(replace(regexp_replace(price, '^\\$', ''), ',', '') AS DOUBLE)"


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({c} AS DATE) END")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listings(spark, data_dir)


# ---------------------------------------------------------------- parsed values

def parsed_values(listings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    price = parse_money("price")
    since = parse_date("host_since")
    return listings.select(
        "id",
        price.alias("price"),
        since.alias("host_since"),
        tenure_years(since, as_of).alias("years_as_host"),
        flag_is_true("host_is_superhost").alias("superhost"),
        capacity().alias("capacity"),
        nightly_price(price).alias("nightly_price"),
        review_count().cast("double").alias("review_count"),
    )


def parsed_listing_values(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parsed price, host tenure and superhost flag, plus derived capacity,
    nightly price and yearly review volume, per listing."""
    return parsed_values(_listings(spark, data_dir), as_of)


PARSED_LISTING_VALUES_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL}), p AS (SELECT *, {PRICE_SQL} AS p, {date_sql('host_since')} AS hs FROM l)
SELECT id, p AS price, hs AS host_since,
       CAST(floor(datediff('day', hs, DATE '2024-06-30') / 365.0) AS INTEGER) AS years_as_host,
       coalesce(host_is_superhost = 't', false) AS superhost,
       CAST(beds + bedrooms + accommodates AS DOUBLE) AS capacity,
       CASE WHEN minimum_nights <> 0 THEN p / minimum_nights END AS nightly_price,
       number_of_reviews + 12.0 * reviews_per_month AS review_count
FROM p
"""


# ---------------------------------------------------------------- bathrooms

def bathroom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bathroom text as numbers under the digit rule and the word rule."""
    return _listings(spark, data_dir).select(
        "id", "bathrooms_text",
        la.bathrooms_by_digits().alias("count_digits"),
        la.bathrooms_by_words().alias("count_words"))


BATHROOM_COUNTS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, bathrooms_text,
  CASE WHEN bathrooms_text IS NULL THEN NULL
       WHEN contains(bathrooms_text, '0') THEN 0.0
       ELSE coalesce(TRY_CAST(regexp_extract(bathrooms_text, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE), 0.0)
  END AS count_digits,
  CASE WHEN bathrooms_text IN ('Half-bath', 'Shared half-bath', 'Private half-bath') THEN 0.5
       ELSE TRY_CAST(trim(replace(replace(replace(replace(replace(bathrooms_text,
            'baths', ''), 'shared bath', ''), 'private', ''), 'bath', ''), 'shared', '')) AS DOUBLE)
  END AS count_words
FROM l
"""


# ---------------------------------------------------------------- rare property types

#: Property types that the boosted model's features count as 'Other'.
RARE_PROPERTY_TYPES = [
    "Camper/RV", "Entire chalet", "Cave", "Yurt", "Earthen home", "Barn", "Private room", "Room in hostel",
    "Entire cabin", "Tiny home", "Room in serviced apartment", "Entire cottage", "Casa particular",
    *[f"Private room in {x}" for x in ("barn", "bungalow", "casa particular", "villa", "farm stay", "earthen home",
                                       "nature lodge", "cabin", "tiny home")],
    *[f"Shared room in {x}" for x in ("boat", "houseboat", "condo", "home", "hotel", "rental unit")],
]


def replace_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property type per listing, with the listed rare types as 'Other'."""
    kind = F.col("property_type")
    return _listings(spark, data_dir).select(
        "id", "property_type", F.when(kind.isin(RARE_PROPERTY_TYPES), "Other").otherwise(kind).alias("property_type_common"))


REPLACE_WITH_OTHER_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, property_type,
  CASE WHEN property_type IN ({', '.join(f"'{x}'" for x in RARE_PROPERTY_TYPES)}) THEN 'Other'
       ELSE property_type END AS property_type_common
FROM l
"""


# ---------------------------------------------------------------- amenities

def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine case-sensitive amenity phrase flags per listing."""
    flags = la.amenity_flags()
    return _listings(spark, data_dir).select("id", *[c.alias(n) for n, c in flags.items()])


AMENITY_FLAGS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, {', '.join(f"coalesce(contains(amenities, '{p}'), false) AS {n}" for n, p in la.AMENITY_PHRASES.items())}
FROM l
"""


# ---------------------------------------------------------------- property groups

def property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property group per listing, and the exploratory variant with boats apart."""
    return _listings(spark, data_dir).select(
        "id", "property_type", la.property_group().alias("property_group"),
        la.property_group(boats_apart=True).alias("property_group_eda"))


def property_group_sql(c: str = "property_type", boats_apart: bool = False) -> str:
    whens = " ".join(f"WHEN contains({c}, '{n}') THEN '{g}'" for n, g in la.PROPERTY_GROUP_RULES)
    boat = f"WHEN contains({c}, 'Boat') THEN 'Unknown' " if boats_apart else ""
    return f"CASE WHEN {c} IS NULL THEN NULL {whens} {boat}ELSE 'Other' END"


PROPERTY_GROUPS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, property_type, {property_group_sql()} AS property_group,
       {property_group_sql(boats_apart=True)} AS property_group_eda
FROM l
"""


# ---------------------------------------------------------------- price bands

def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature price range and recommendation budget band of each parsed price."""
    price = parse_money("price")
    return _listings(spark, data_dir).select(
        "id", price.alias("price"), la.price_range(price).alias("price_range"),
        la.budget_band(price).alias("budget_band"))


def band_sql(c: str, bins) -> str:
    parts = [f"CASE WHEN {c} IS NULL OR {c} <= {float(bins[0][0])} THEN NULL"]
    for _lo, hi, label in bins:
        if hi == float("inf"):
            parts.append(f"ELSE '{label}' END")
        else:
            parts.append(f"WHEN {c} <= {float(hi)} THEN '{label}'")
    return " ".join(parts)


PRICE_BANDS_SQL = f"""
WITH l AS (SELECT id, {PRICE_SQL} AS price FROM ({LISTINGS_ONCE_SQL}))
SELECT id, price, {band_sql('price', la.PRICE_RANGE_BINS)} AS price_range,
       {band_sql('price', la.BUDGET_BAND_BINS)} AS budget_band
FROM l
"""


# ---------------------------------------------------------------- general score

def general_score(spark: SparkSession, data_dir: str,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """Unnormalised weighted sum of rating, communication and location scores."""
    return _listings(spark, data_dir).select(
        "id", general_score_expr(weights or GENERAL_SCORE_WEIGHTS).alias("general_score"))


GENERAL_SCORE_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, {' + '.join(f'{c} * {w!r}::DOUBLE' for c, w in GENERAL_SCORE_WEIGHTS.items())} AS general_score
FROM l
"""


# ---------------------------------------------------------------- room type codes

def room_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed room-type codes renumbered densely over the codes present.

    The codes present are at most the four mapped ones, so that tiny table is
    broadcast back to the listings.
    """
    df = _listings(spark, data_dir).select("id", "room_type",
                                           la.room_type_code().alias("fixed"))
    present = (df.select("fixed").where(F.col("fixed").isNotNull()).distinct()
               .withColumn("room_code",
                           (F.dense_rank().over(Window.orderBy("fixed")) - 1).cast("int")))
    return (df.join(F.broadcast(present), "fixed", "left")
            .select("id", "room_type", "room_code"))


ROOM_TYPE_CODES_SQL = f"""
WITH l AS (SELECT id, room_type,
    CASE room_type WHEN 'Entire home/apt' THEN 0 WHEN 'Private room' THEN 1
                   WHEN 'Hotel room' THEN 2 WHEN 'Shared room' THEN 3 END AS fixed
  FROM ({LISTINGS_ONCE_SQL})),
c AS (SELECT fixed, CAST(dense_rank() OVER (ORDER BY fixed) - 1 AS INTEGER) AS room_code
      FROM (SELECT DISTINCT fixed FROM l WHERE fixed IS NOT NULL))
SELECT id, room_type, room_code FROM l LEFT JOIN c USING (fixed)
"""


# ---------------------------------------------------------------- description tokens

def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each description ('No description' if null)."""
    return _listings(spark, data_dir).select(
        "id", word_tokens(description_text()).alias("tokens"))


DESCRIPTION_TOKENS_SQL = f"""
WITH l AS ({LISTINGS_ONCE_SQL})
SELECT id, list_filter(regexp_extract_all(lower(coalesce(description, 'No description')), '[\\p{{L}}_]+'),
                       lambda t: length(t) BETWEEN 2 AND 15 AND NOT starts_with(t, '_')) AS tokens
FROM l
"""


# ---------------------------------------------------------------- price fills

def with_price(listings: DataFrame) -> DataFrame:
    return listings.withColumn("price", parse_money("price"))


def filled_prices(listings: DataFrame) -> DataFrame:
    """Listings with parsed ``price`` and ``price_filled`` by neighbourhood mean."""
    return fill_group_mean(with_price(listings), "price", ["neighbourhood_cleansed"],
                           out="price_filled", mean_col="group_mean")


def fill_price_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and zero prices take their neighbourhood's mean price (else 0)."""
    return filled_prices(_listings(spark, data_dir)).select(
        "id", "neighbourhood_cleansed", "price", "group_mean", "price_filled")


FILL_PRICE_BY_NEIGHBOURHOOD_SQL = f"""
WITH l AS (SELECT id, neighbourhood_cleansed, {PRICE_SQL} AS price FROM ({LISTINGS_ONCE_SQL})),
m AS (SELECT neighbourhood_cleansed, avg(price) AS group_mean FROM l GROUP BY 1)
SELECT id, l.neighbourhood_cleansed, price, group_mean,
       CASE WHEN price IS NULL OR price = 0 THEN coalesce(group_mean, 0) ELSE price END AS price_filled
FROM l LEFT JOIN m ON l.neighbourhood_cleansed IS NOT DISTINCT FROM m.neighbourhood_cleansed
"""


CASCADE_LEVELS = [["neighbourhood_cleansed", "room_type", "property_group"],
                  ["neighbourhood_cleansed", "room_type"],
                  ["neighbourhood_cleansed"]]


def fill_missing_prices_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and zero prices from the finest group level with a mean."""
    df = with_price(_listings(spark, data_dir)).withColumn("property_group", la.property_group())
    return fill_cascade(df, "price", CASCADE_LEVELS, out="price_filled", level_col="level") \
        .select("id", "price", "price_filled", "level")


FILL_MISSING_PRICES_CASCADE_SQL = f"""
WITH l AS (SELECT id, neighbourhood_cleansed AS n, room_type AS r, {property_group_sql()} AS g,
                  {PRICE_SQL} AS price FROM ({LISTINGS_ONCE_SQL})),
m3 AS (SELECT n, r, g, avg(price) AS m FROM l GROUP BY ALL),
m2 AS (SELECT n, r, avg(price) AS m FROM l GROUP BY ALL),
m1 AS (SELECT n, avg(price) AS m FROM l GROUP BY ALL),
j AS (SELECT l.*, m3.m AS a3, m2.m AS a2, m1.m AS a1 FROM l
      LEFT JOIN m3 ON l.n IS NOT DISTINCT FROM m3.n AND l.r IS NOT DISTINCT FROM m3.r AND l.g IS NOT DISTINCT FROM m3.g
      LEFT JOIN m2 ON l.n IS NOT DISTINCT FROM m2.n AND l.r IS NOT DISTINCT FROM m2.r
      LEFT JOIN m1 ON l.n IS NOT DISTINCT FROM m1.n)
SELECT id, price,
  CASE WHEN price IS NULL OR price = 0 THEN coalesce(a3, a2, a1, 0) ELSE price END AS price_filled,
  CAST(CASE WHEN price IS NULL OR price = 0 THEN
       CASE WHEN a3 IS NOT NULL THEN 3 WHEN a2 IS NOT NULL THEN 2 WHEN a1 IS NOT NULL THEN 1 ELSE 0 END
  END AS INTEGER) AS level
FROM j
"""
