"""Expected accidents per city and day for the weeks ahead, with a look back.

A city's level is its recent daily mean, drawn towards its share of the past
year the fewer accidents it has. All cities together give the season: how last
year went on after the same weeks. The same rule is applied twice, to
everything known now and to what was known four weeks ago, so that the second
forecast can be compared with what happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.star import Star
from stellate.session import scratch_path

HORIZON = 28
# The same weekday a year earlier.
YEAR = 364
# Accidents at which a city's recent weeks count as much as its share of the year.
CITY_PRIOR = 1000
# Accidents by which the change of season is drawn towards none.
SEASON_PRIOR = 200


def _rows_between(oldest: int, newest: int):
    """Accidents from ``oldest`` to ``newest`` days before the forecast was made."""
    return F.coalesce(F.sum(F.when(F.col("age").between(newest, oldest), F.col("n"))), F.lit(0))


def forecast_levels(daily: DataFrame, last_day, horizon: int = HORIZON) -> DataFrame:
    """Each city's expected accidents a day, as of ``last_day`` and as of ``horizon`` days earlier.

    ``daily`` holds the accidents ``n`` of each ``city`` and ``day``. Columns:
    city, lag (0 or ``horizon``) and forecast. Days after the forecast was made
    play no part in it.
    """
    windows = {
        "recent": _rows_between(horizon - 1, 0),
        "year": _rows_between(YEAR - 1, 0),
        "season_from": _rows_between(YEAR + horizon - 1, YEAR),
        "season_to": _rows_between(YEAR - 1, YEAR - horizon),
    }
    cities = (
        daily.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(horizon))))
        .withColumn("age", F.datediff(F.lit(last_day), "day") - F.col("lag"))
        .groupBy("city", "lag")
        .agg(*[rows.alias(name) for name, rows in windows.items()])
    )
    # Two rows, one for each lag.
    total = cities.groupBy("lag").agg(*[F.sum(name).alias(f"all_{name}") for name in windows])
    recent, known = F.col("recent"), F.col("all_season_from") * F.col("all_season_to") > 0
    by_share = F.coalesce(F.try_divide(F.col("year") * F.col("all_recent"), F.col("all_year")), F.lit(0.0))
    weight = F.greatest(recent, by_share)
    level = (weight * recent + CITY_PRIOR * by_share) / (weight + CITY_PRIOR)
    season = F.when(known, (F.col("all_season_to") + SEASON_PRIOR) / (F.col("all_season_from") + SEASON_PRIOR)).otherwise(1.0)
    return cities.join(F.broadcast(total), "lag").select("city", "lag", (level * season / horizon).alias("forecast"))


def forecast_accidents(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per city and day, from ``horizon`` days back to ``horizon`` days ahead of the last day with accidents.

    ``rows`` holds one row per accident with its ``city`` and ``day``; a null
    city counts as one city. accident_count is null for days to come. Without
    rows the result is empty.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "daily-accidents")
    rows.groupBy("city", "day").agg(F.count("*").alias("n")).write.parquet(path)
    daily = spark.read.parquet(path)
    last_day = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")

    ahead = forecast_levels(daily, last_day, horizon).select(
        "city", F.explode(F.sequence(1 - F.col("lag"), horizon - F.col("lag"))).alias("offset"), "forecast", F.lit(0).alias("n")
    )
    counted = daily.select("city", F.datediff("day", last_day).alias("offset"), F.lit(None).cast("double").alias("forecast"), "n")
    return (
        ahead.unionByName(counted.where(F.col("offset") > -horizon))
        .groupBy("city", "offset")
        .agg(F.max("forecast").alias("forecast"), F.sum("n").alias("n"))
        .select(
            "city",
            F.date_add(last_day, F.col("offset")).alias("day"),
            F.when(F.col("offset") <= 0, F.col("n")).alias("accident_count"),
            "forecast",
        )
    )


def city_accident_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's accidents per day for the next four weeks, and the last four as they would have been forecast."""
    rows = Star.read(spark, folder).rows("time", "location")
    return forecast_accidents(rows.select("city", F.make_date("year", "month", "day").alias("day")))
