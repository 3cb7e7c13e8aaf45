"""Forecast how many reviews each neighbourhood's listings will get, month by month.

A neighbourhood alone has too few reviews for a season of its own.  So the yearly
total, its growth and the season are those of all neighbourhoods together, and each
neighbourhood gets its share, in which recent years weigh more.  The same rule is
tried on the year before, whose outcome is known.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..session import cut_lineage
from ..sources import tables

#: Years of history that a forecast looks at.
YEARS = 3

#: Growth from one year to the next is carried on within these bounds.
GROWTH = (0.5, 2.0)


def monthly_demand(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews by neighbourhood and month (``month``: months since year 0)."""
    day = parse_date("date")
    per_listing = (reviews.select("listing_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).where("month is not null")
                   .groupBy("listing_id", "month").agg(F.count("*").alias("reviews")))
    places = listings.where("neighbourhood_cleansed is not null").select(F.col("id").alias("listing_id"), "neighbourhood_cleansed")
    return (per_listing.join(places, "listing_id").groupBy("neighbourhood_cleansed", "month")
            .agg(F.sum("reviews").alias("reviews")))


def forecast_demand(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Two forecasts of twelve months each for every neighbourhood of the listings.

    The latest month with reviews may be incomplete and isn't used.  The forecast
    proper starts with it; the test (``is_test``) covers the twelve months before
    and uses only what came before those.  ``actual`` is the demand of a test month,
    ``last_year`` that of the same month one year before.  Without any dated review
    there are no rows; reviews of unknown listings and listings without a
    neighbourhood don't count.
    """
    spark = reviews.sparkSession
    demand = cut_lineage(monthly_demand(reviews, listings))
    latest = demand.agg(F.max("month")).first()[0]
    starts = spark.createDataFrame([] if latest is None else [(latest - 12, True), (latest, False)], "start int, is_test boolean")
    # ``step`` is the month of the forecast year that a past month corresponds to, ``ago`` the years between them.
    past = (demand.join(F.broadcast(starts), F.expr(f"month < start and month >= start - {12 * YEARS}"))
            .withColumn("step", F.pmod(F.col("month") - F.col("start"), F.lit(12)))
            .withColumn("ago", ((F.col("start") + F.col("step") - F.col("month")) / 12).cast("int")))

    years = past.groupBy("start", "ago").agg(F.sum("reviews").alias("total"))
    season = (past.groupBy("start", "ago", "step").agg(F.sum("reviews").alias("reviews")).join(years, ["start", "ago"])
              .groupBy("start", "step").agg(F.sum(F.col("reviews") / F.col("total")).alias("part")))
    of_year = lambda ago: F.coalesce(F.sum(F.when(F.col("ago") == ago, F.col("total"))), F.lit(0))
    growth = F.least(F.greatest(F.coalesce(F.try_divide(of_year(1), of_year(2)), F.lit(1.0)), F.lit(GROWTH[0])), F.lit(GROWTH[1]))
    level = years.groupBy("start").agg((of_year(1) * growth / F.count("*")).alias("level"),
                                       F.sum(F.col("total") * (YEARS + 1 - F.col("ago"))).alias("weight"))
    shares = (past.groupBy("start", "neighbourhood_cleansed").agg(F.sum(F.col("reviews") * (YEARS + 1 - F.col("ago"))).alias("own"))
              .join(level, "start").selectExpr("start", "neighbourhood_cleansed", "own / weight * level AS expected"))

    months = (listings.select("neighbourhood_cleansed").where("neighbourhood_cleansed is not null").distinct()
              .crossJoin(F.broadcast(starts)).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(11)))))
    counted = lambda name, back: demand.select("neighbourhood_cleansed", (F.col("month") + back).alias("at"), F.col("reviews").alias(name))
    place = ["neighbourhood_cleansed", "at"]
    return (months.withColumn("at", F.col("start") + F.col("step"))
            .join(shares, ["start", "neighbourhood_cleansed"], "left").join(season, ["start", "step"], "left")
            .join(counted("seen", 0), place, "left").join(counted("before", 12), place, "left")
            .select("neighbourhood_cleansed", F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
                    "is_test", F.when(F.col("is_test"), F.coalesce("seen", F.lit(0))).cast("long").alias("actual"),
                    F.coalesce(F.col("expected") * F.col("part"), F.lit(0.0)).alias("forecast"),
                    F.coalesce("before", F.lit(0)).cast("long").alias("last_year")))


def backtest_errors(forecast: DataFrame) -> DataFrame:
    """One row: total error in the test months, and that of repeating last year."""
    return forecast.where("is_test").agg(
        F.sum("actual").alias("reviews"), F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("error"),
        F.sum(F.abs(F.col("actual") - F.col("last_year"))).alias("error_of_last_year"))


def neighbourhood_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the coming twelve months per neighbourhood, after a test on the last twelve.

    The log says how far the test was off, beside simply repeating the year before.
    """
    forecast = cut_lineage(forecast_demand(tables.reviews(spark, data_dir), tables.listings(spark, data_dir)))
    tested = backtest_errors(forecast).first()
    logging.getLogger(__name__).info("Forecast of %s reviews off by %s; repeating last year: %s",
                                     tested["reviews"], tested["error"], tested["error_of_last_year"])
    return forecast.drop("last_year")
