"""A seeded table of synthetic accident records of any size.

Every value is a pure function of the row id and the seed: a uniform draw is
``(xxhash64(id, seed, tag) >>> 12 + 0.5) / 2^52``, so the table does not depend
on how many partitions produce it (``rand(seed)`` would). The job is one
``range`` and one projection, with no shuffle.

The distributions are those of the feed the library was built for: weighted hours,
months, cities, weather and severities; uniform years, days, road types and
vehicle counts; durations normal around a mean per severity with a standard
deviation of 0.3 times the mean, raised to at least 5 minutes and kept to one
decimal; and the night flag derived from the hour.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.calendar import night_by_hour

# Relative weight of each hour of day 0..23: hours 0-2 are 2.2, 6-8 are 1.8,
# 17-20 are 3.0, 22-23 are 2.0, every other hour 1.0.
HOUR_WEIGHTS = [2.2, 2.2, 2.2, 1.0, 1.0, 1.0, 1.8, 1.8, 1.8, 1.0, 1.0, 1.0,
                1.0, 1.0, 1.0, 1.0, 1.0, 3.0, 3.0, 3.0, 3.0, 1.0, 2.0, 2.0]
# Relative weight of each month, January to December.
MONTH_WEIGHTS = [1.3, 1.2, 1.0, 0.9, 0.9, 0.9, 0.9, 0.9, 1.0, 1.1, 1.3, 1.4]
YEARS = (2023, 2026)  # first year, year after the last
DAYS = (1, 28)  # first day, day after the last: days 28-31 never occur
CITIES = ["Hanoi", "Ho Chi Minh City", "Da Nang", "Hai Phong", "Can Tho", "Nha Trang"]
CITY_WEIGHTS = [0.28, 0.30, 0.14, 0.12, 0.08, 0.08]
ROAD_TYPES = ["Highway", "Urban Street", "Intersection", "Bridge", "Residential"]
WEATHER = ["Clear", "Rain", "Fog", "Storm"]
WEATHER_WEIGHTS = [0.60, 0.25, 0.10, 0.05]
SEVERITIES = ["Minor", "Moderate", "Severe", "Fatal"]
SEVERITY_WEIGHTS = [0.55, 0.28, 0.13, 0.04]
# Mean closure duration in minutes per severity.
SEVERITY_MEAN_MINUTES = {"Minor": 20, "Moderate": 45, "Severe": 90, "Fatal": 150}
DURATION_SIGMA_RATIO = 0.3
MIN_DURATION = 5.0
VEHICLES = (1, 5)  # fewest, one more than the most

_TWO_POW_52 = float(1 << 52)


def uniform(seed: int, tag: str, row_id: Column | None = None) -> Column:
    """A uniform draw in (0, 1) from the row id, the seed and a per-column tag."""
    rid = F.col("id") if row_id is None else row_id
    bits = F.shiftrightunsigned(F.xxhash64(rid, F.lit(seed), F.lit(tag)), 12)
    return (bits.cast("double") + 0.5) / _TWO_POW_52


def weighted_column(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """The value whose normalised cumulative weight first exceeds ``u``."""
    total = float(sum(weights))
    out = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        out = F.when(u < cumulative, F.lit(value)) if out is None else out.when(u < cumulative, F.lit(value))
    last = F.lit(values[-1])
    return last if out is None else out.otherwise(last)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high)."""
    return (F.lit(low) + F.floor(u * (high - low))).cast("int")


def uniform_choice(u: Column, values: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(u, 1, len(values) + 1))


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller transform of two uniform draws."""
    return F.sqrt(F.log(u1) * -2.0) * F.cos(u2 * (2 * math.pi))


def conditional_normal(key: Column, means: dict[str, float], z: Column, sigma_ratio: float, floor_value: float) -> Column:
    """mean(key) * (1 + sigma_ratio * z), raised to ``floor_value`` and rounded half to even at one decimal."""
    mean = F.element_at(F.create_map(*[F.lit(x) for kv in means.items() for x in kv]), key).cast("double")
    return F.bround(F.greatest(F.lit(floor_value), mean + mean * sigma_ratio * z), 1)


def synthetic_reports(spark: SparkSession, rows: int, seed: int = 11, partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic accident reports with the raw columns and feed columns.

    ``source_seq`` is the row id and each report arrives five minutes after
    the accident, so the table can be loaded like a delivered feed.
    """
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)

    def u(tag: str) -> Column:
        return uniform(seed, tag)

    drawn = base.select(
        "id",
        F.format_string("ACC-%06d", F.col("id")).alias("accident_id"),
        uniform_int(u("year"), *YEARS).alias("_year"),
        weighted_column(u("month"), list(range(1, 13)), MONTH_WEIGHTS).alias("_month"),
        uniform_int(u("day"), *DAYS).alias("_day"),
        weighted_column(u("hour"), list(range(24)), HOUR_WEIGHTS).alias("_hour"),
        weighted_column(u("city"), CITIES, CITY_WEIGHTS).alias("city"),
        uniform_choice(u("road_type"), ROAD_TYPES).alias("road_type"),
        weighted_column(u("weather"), WEATHER, WEATHER_WEIGHTS).alias("weather"),
        weighted_column(u("severity"), SEVERITIES, SEVERITY_WEIGHTS).alias("severity"),
        standard_normal(u("duration_1"), u("duration_2")).alias("_z"),
        uniform_int(u("vehicles"), *VEHICLES).alias("vehicles_involved"),
    )
    ts = F.make_timestamp_ntz("_year", "_month", "_day", "_hour", F.lit(0), F.lit(0))
    return drawn.select(
        "accident_id",
        ts.alias("accident_datetime"),
        "city",
        "road_type",
        "weather",
        "severity",
        conditional_normal(F.col("severity"), SEVERITY_MEAN_MINUTES, F.col("_z"), DURATION_SIGMA_RATIO, MIN_DURATION).alias(
            "duration_minutes"
        ),
        night_by_hour("_hour").alias("is_night"),
        "vehicles_involved",
        F.col("id").alias("source_seq"),
        (ts + F.make_dt_interval(mins=F.lit(5))).alias("ingested_at"),
        F.lit(None).cast("string").alias("narrative"),
    )
