"""Compare each listing's nightly price with comparable listings around it.

Places are points on a sphere in space, cut into cubes as wide as the search radius:
whatever is near lies in the same cube or one next to it, at any latitude and across
the date line.  So each listing meets only its surroundings, never the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_money
from ..sources import tables
from .listing_values import LISTINGS_ONCE_SQL, PRICE_SQL

EARTH_M = 6_371_000.0
RADIUS_M = 500.0


def _cubes(side: float) -> list[Column]:
    """The cube that a place lies in, as three whole numbers."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * (EARTH_M / side)).alias(name) for axis, name in zip(axes, "xyz")]


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between two sides of a join."""
    lat = F.sin(F.radians(F.col(f"{a}.latitude") - F.col(f"{b}.latitude")) / 2)
    lon = F.sin(F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude")) / 2)
    both = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
    return 2 * EARTH_M * F.asin(F.least(F.sqrt(lat * lat + both * lon * lon), F.lit(1.0)))


def compare_nearby(listings: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Number of comparables, their median price and the share of cheaper ones.

    Comparables have the same room type and capacity and lie within ``radius_m``
    metres.  Listings without a price above 0 are left out; those without a place
    have no comparables.
    """
    priced = (listings.select("id", "room_type", "accommodates", "latitude", "longitude", parse_money("price").alias("price"))
              .where("price > 0"))
    # The straight way through the sphere is never longer; a little room for rounding.
    side = max(2 * EARTH_M * math.sin(min(radius_m / (2 * EARTH_M), math.pi / 2)) * 1.000001, 0.01)
    near = priced.select("*", *_cubes(side))
    steps = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    seekers = near
    for axis in "xyz":
        seekers = seekers.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("x", "y", "z", "room_type", "accommodates")]
    pairs = (seekers.alias("a").join(near.alias("b"), [*same, F.col("a.id") != F.col("b.id"), _distance("a", "b") <= radius_m])
             .select(F.col("a.id").alias("id"), F.col("a.price").alias("own"), F.col("b.price").alias("other")))
    found = pairs.groupBy("id").agg(F.count("*").alias("comparables"), F.median("other").alias("median_price"),
                                    F.avg((F.col("other") < F.col("own")).cast("double")).alias("cheaper_share"))
    return (priced.select("id", "price").join(found, "id", "left")
            .select("id", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "median_price", "cheaper_share"))


def nearby_price_comparison(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Whether each listing is dear or cheap for its surroundings."""
    return compare_nearby(tables.listings(spark, data_dir), radius_m)


NEARBY_PRICE_COMPARISON_SQL = f"""
WITH l AS (SELECT id, room_type, accommodates, radians(latitude) AS lat, radians(longitude) AS lon, {PRICE_SQL} AS price
           FROM ({LISTINGS_ONCE_SQL})),
k AS (SELECT * FROM l WHERE price > 0)
SELECT a.id, any_value(a.price) AS price, count(b.id) AS comparables, median(b.price) AS median_price,
       avg(CASE WHEN b.price < a.price THEN 1.0 WHEN b.id IS NOT NULL THEN 0.0 END) AS cheaper_share
FROM k a LEFT JOIN k b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
  AND 2 * {EARTH_M} * asin(least(1.0, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= {RADIUS_M}
GROUP BY a.id
"""
