"""Jobs that mend a stored star and replace it by the mended one.

Each writes all four tables as a new load and publishes it at the end (see
:mod:`stellate.operators.star_store`), so readers see the star before or after
the repair. Running a job on its own output changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.calendar import day_name, is_weekend, night_by_hour
from stellate.functions.text import WHITE_SPACE, city_key
from stellate.operators.star import Star, checked_broadcast
from stellate.operators.star_store import StarLoad, new_load_id, publish, write_counted
from stellate.schema import FACT_COLUMNS, STAR_TABLES
from stellate.session import scratch_path


def store_star(star: Star, target: str) -> StarLoad:
    """Write the star's four tables as one load under ``target`` and publish it."""
    spark = star.fact.sparkSession
    load_id = new_load_id()
    folder = f"{target}/loads/{load_id}"
    counts = {name: write_counted(star.table(name), f"{folder}/{name}.parquet", name) for name in STAR_TABLES}
    publish(spark, target, load_id)
    return StarLoad(folder, counts)


# --------------------------------------------------------------------------
# One spelling for each city
# --------------------------------------------------------------------------

_SPACES = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)

UNIFY_CITY_SPELLINGS_SQL = f"""
WITH places AS (
  SELECT location_id, city, road_type, lower(trim(nfc_normalize(city), {_SPACES})) AS city_key FROM dim_location),
used AS (
  SELECT city_key, city, COUNT(f.location_id) AS n FROM places LEFT JOIN fact_accident f USING (location_id)
  WHERE city IS NOT NULL GROUP BY ALL),
names AS (SELECT city_key, arg_min(city, (-n, city)) AS name FROM used GROUP BY city_key),
merged AS (
  SELECT p.location_id AS old_id, n.name AS city, p.road_type,
         MIN(p.location_id) OVER (PARTITION BY p.city_key, p.road_type) AS location_id
  FROM places p LEFT JOIN names n USING (city_key))
SELECT f.accident_id, f.time_id, COALESCE(m.location_id, f.location_id) AS location_id, f.accident_type_id,
       f.duration_minutes, f.vehicles_involved, f.accident_count, m.city, m.road_type
FROM fact_accident f LEFT JOIN merged m ON f.location_id = m.old_id
"""


def unified_locations(star: Star) -> DataFrame:
    """For every location_id the member it is merged into: old_id, location_id, city, road_type.

    Spellings that agree after Unicode normalisation, without outer white space
    and in lower case are one city. It is called by the spelling with the most
    fact rows, ties going to the first in code point order. Of merged members
    the smallest location_id stays. Null matches null.
    """
    rows = star.fact.groupBy("location_id").agg(F.count("*").alias("n"))
    places = star.dim_location.join(rows, "location_id", "left").withColumn("city_key", city_key("city"))
    spellings = places.groupBy("city_key", "city").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    names = spellings.groupBy("city_key").agg(F.min_by("city", F.struct(-F.col("n"), "city")).alias("name"))
    # Null cities have a null key, which no name joins; they stay null.
    same = Window.partitionBy("city_key", "road_type")
    return places.join(names, "city_key", "left").select(
        F.col("location_id").alias("old_id"),
        F.min("location_id").over(same).alias("location_id"),
        F.col("name").alias("city"),
        "road_type",
    )


def unify_cities(star: Star, target: str) -> StarLoad:
    """Store ``star`` with one spelling for each city as the newest load under ``target``.

    No fact row is lost: those whose location_id has no member keep it.
    """
    spark = star.fact.sparkSession
    staged = scratch_path(spark, "unified_locations")
    size = write_counted(unified_locations(star), staged, "unified_locations")
    merged = spark.read.parquet(staged)
    ids = merged.select(F.col("old_id").alias("_old"), F.col("location_id").alias("_new"))
    fact = star.fact.join(checked_broadcast(ids, size), F.col("location_id") == F.col("_old"), "left")
    fact = fact.withColumn("location_id", F.coalesce("_new", "location_id")).select(*FACT_COLUMNS)
    dim_location = merged.where("old_id = location_id").select("location_id", "city", "road_type")
    return store_star(Star(fact, star.dim_time, dim_location, star.dim_accident_type), target)


def unify_city_spellings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored star with each city's spellings merged; returns its facts with their city and road type."""
    star = unify_cities(Star.read(spark, folder), target or scratch_path(spark, "star_unified")).star(spark)
    size = star.dimension_rows("location")
    return star.fact.join(checked_broadcast(star.dim_location, size), "location_id", "left").select(
        *FACT_COLUMNS, "city", "road_type"
    )


# --------------------------------------------------------------------------
# Hours, repeats and conflicts
# --------------------------------------------------------------------------

REPAIR_STORED_STAR_SQL = """
WITH hours AS (
  SELECT *, try_strptime(CAST(time_id AS VARCHAR), '%Y%m%d%H') AS hour_start FROM fact_accident
  WHERE time_id BETWEEN 1000000 AND 9999999999 AND length(CAST(time_id AS VARCHAR)) = 10),
facts AS (SELECT * EXCLUDE (hour_start), hour_start FROM hours WHERE hour_start IS NOT NULL),
ids AS (
  SELECT accident_id, COUNT(DISTINCT time_id) <= 1 AND COUNT(DISTINCT location_id) <= 1
         AND COUNT(DISTINCT accident_type_id) <= 1 AND COUNT(DISTINCT duration_minutes) <= 1
         AND COUNT(DISTINCT vehicles_involved) <= 1 AND COUNT(DISTINCT accident_count) <= 1 AS agree
  FROM facts GROUP BY accident_id),
mended AS (
  SELECT accident_id, MAX(time_id) AS time_id, MAX(location_id) AS location_id, MAX(accident_type_id) AS accident_type_id,
         MAX(duration_minutes) AS duration_minutes, MAX(vehicles_involved) AS vehicles_involved,
         MAX(accident_count) AS accident_count, MAX(hour_start) AS hour_start
  FROM facts JOIN ids USING (accident_id) WHERE agree GROUP BY accident_id
  UNION ALL SELECT facts.* FROM facts JOIN ids USING (accident_id) WHERE NOT agree)
SELECT * EXCLUDE (hour_start), dayname(hour_start) AS day_of_week,
       CASE WHEN hour(hour_start) BETWEEN 6 AND 21 THEN 0 ELSE 1 END AS is_night,
       CASE WHEN isodow(hour_start) > 5 THEN 1 ELSE 0 END AS is_weekend
FROM mended
"""


def _hour_start(time_id: str = "time_id") -> F.Column:
    """The hour that a key yyyyMMddHH names, or null if there is no such hour."""
    key = F.col(time_id)
    part = lambda divisor, size: F.pmod(F.floor(key / divisor), F.lit(size)).cast("int")
    day = F.when(key.between(10**9, 10**10 - 1), F.try_make_timestamp_ntz(
        part(10**6, 10**4), part(10**4, 100), part(100, 100), F.lit(0), F.lit(0), F.lit(0)
    ))
    return F.when(part(1, 100) < 24, day + F.make_dt_interval(F.lit(0), part(1, 100)))


def mended_facts(fact: DataFrame) -> DataFrame:
    """``fact`` with one row for each accident_id whose rows don't contradict each other, and ``conflict``.

    Such rows are filled up from one another. Where two rows hold different
    values in one column, all rows of that accident stay, marked as a conflict.
    """
    columns = [c for c in FACT_COLUMNS if c != "accident_id"]
    agree = reduce(lambda a, b: a & b, [F.min(c).eqNullSafe(F.max(c)) for c in columns])
    found = fact.groupBy("accident_id").agg(F.count("*").alias("rows"), agree.alias("agree"), *[F.max(c).alias(c) for c in columns])
    staged = scratch_path(fact.sparkSession, "mended_facts")
    found.write.parquet(staged)
    found = fact.sparkSession.read.parquet(staged)
    # Conflicts are rare; only their rows are fetched from the facts again.
    disputed = fact.join(found.where(~F.col("agree")).select("accident_id"), "accident_id", "left_semi")
    return found.where("agree").select(*FACT_COLUMNS, F.lit(False).alias("conflict")).unionByName(
        disputed.select(*FACT_COLUMNS, F.lit(True).alias("conflict"))
    )


def repair_star(star: Star, target: str) -> StarLoad:
    """Store ``star`` without repeated accidents and with every hour that its facts name.

    Three tables come with the load: ``quarantined_fact`` and
    ``quarantined_time`` hold rows whose time_id is no hour, ``conflicts`` the
    rows of accidents that contradict each other.
    """
    spark = star.fact.sparkSession
    real = _hour_start().isNotNull()
    side = f"{target}/repairs/{new_load_id()}"
    star.fact.where(~real).write.parquet(f"{side}/quarantined_fact")
    star.dim_time.where(~real).write.parquet(f"{side}/quarantined_time")
    mended_facts(star.fact.where(real)).write.parquet(f"{side}/facts")
    facts = spark.read.parquet(f"{side}/facts")
    facts.where("conflict").select(*FACT_COLUMNS).write.parquet(f"{side}/conflicts")

    # The stored timestamp of an hour stays; new hours get their full hour.
    known = star.dim_time.where(real).select("time_id", "full_datetime")
    hours = known.unionByName(facts.select("time_id", F.lit(None).cast("timestamp_ntz").alias("full_datetime")))
    start = _hour_start()
    dim_time = hours.groupBy("time_id").agg(F.min("full_datetime").alias("full_datetime")).select(
        "time_id",
        F.coalesce("full_datetime", start).alias("full_datetime"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
        F.dayofmonth(start).alias("day"),
        F.hour(start).alias("hour"),
        day_name(start).alias("day_of_week"),
        night_by_hour(F.hour(start)).alias("is_night"),
        is_weekend(start).alias("is_weekend"),
    )
    return store_star(Star(facts.select(*FACT_COLUMNS), dim_time, star.dim_location, star.dim_accident_type), target)


def repair_stored_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored star without lost, repeated or mistimed accidents; returns its facts with their hour's calendar."""
    star = repair_star(Star.read(spark, folder), target or scratch_path(spark, "star_repaired")).star(spark)
    return star.rows("time").select(*FACT_COLUMNS, "day_of_week", "is_night", "is_weekend")
