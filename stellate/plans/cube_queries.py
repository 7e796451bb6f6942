"""Cube queries: the named questions asked of the accident cube.

Each is one call of :class:`stellate.operators.cube.Cube`. The SQL beside each
states the same cells over the stored tables for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.cube import Cube
from stellate.operators.star import Star
from stellate.sources.csv_export import default_output

_DSUM = "CAST(SUM(CAST(round(f.duration_minutes * 10) AS BIGINT)) AS DOUBLE) / 10"

_ALL_JOINS = """
FROM fact_accident f
JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
"""


def _cube(spark: SparkSession, folder: str) -> Cube:
    return Cube(Star.read(spark, folder))


CUBE_MONTH_COUNTS_SQL = """
SELECT t.year, t.month, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count
FROM fact_accident f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year, t.month
"""


def cube_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count per non-empty calendar month."""
    return _cube(spark, folder).query(rows=["year", "month"], measures=["accident_count"])


CUBE_CITY_NIGHT_SQL = """
SELECT l.city, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       CAST(SUM(CASE WHEN t.is_night = 1 THEN f.accident_count END) AS DOUBLE)
         / NULLIF(SUM(f.accident_count), 0) AS night_ratio
FROM fact_accident f JOIN dim_time t ON f.time_id = t.time_id JOIN dim_location l ON f.location_id = l.location_id
GROUP BY l.city
"""


def cube_city_night(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count and night fraction per city; null fraction when a city has no night rows."""
    return _cube(spark, folder).query(rows=["city"], measures=["accident_count", "night_ratio"])


CUBE_DRILLDOWN_SQL = f"""
SELECT l.city, l.road_type, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       {_DSUM} / SUM(f.accident_count) AS avg_duration
{_ALL_JOINS}
WHERE a.severity = 'Severe' AND t.year = 2025
GROUP BY l.city, l.road_type
"""


def cube_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """City by road type for Severe accidents in 2025: count and average duration."""
    return _cube(spark, folder).query(
        rows=["city", "road_type"],
        measures=["accident_count", "avg_duration"],
        slicer={"severity": "Severe", "year": 2025},
    )


CUBE_ROLLUP_SQL = """
WITH c AS (SELECT t.year, t.month, f.accident_count, f.duration_minutes, t.is_night
           FROM fact_accident f JOIN dim_time t ON f.time_id = t.time_id)
SELECT CASE GROUPING(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, CAST(SUM(accident_count) AS BIGINT) AS accident_count,
       CAST(SUM(CAST(round(duration_minutes * 10) AS BIGINT)) AS DOUBLE) / 10 AS duration_sum,
       (CAST(SUM(CAST(round(duration_minutes * 10) AS BIGINT)) AS DOUBLE) / 10) / NULLIF(SUM(accident_count), 0) AS avg_duration,
       CAST(SUM(CASE WHEN is_night = 1 THEN accident_count END) AS DOUBLE) / NULLIF(SUM(accident_count), 0) AS night_ratio
FROM c
GROUP BY ROLLUP (year, month)
"""

_ROLLUP_LEVELS = {"00": "month", "01": "year", "11": "all"}


def cube_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Measures at month, year and grand-total level of the calendar hierarchy."""
    cells = _cube(spark, folder).query(
        rows=["year", "month"],
        measures=["accident_count", "duration_sum", "avg_duration", "night_ratio"],
        rollup=True,
        level_column="_flags",
    )
    level = F.element_at(F.create_map(*[F.lit(x) for kv in _ROLLUP_LEVELS.items() for x in kv]), F.col("_flags"))
    return cells.select(
        level.alias("level"), "year", "month", "accident_count", "duration_sum", "avg_duration", "night_ratio"
    )


CUBE_BASE_MEASURES_SQL = """
SELECT CAST(SUM(accident_count) AS BIGINT) AS accident_count,
       CAST(SUM(CAST(round(duration_minutes * 10) AS BIGINT)) AS DOUBLE) / 10 AS duration_sum,
       CAST(SUM(vehicles_involved) AS BIGINT) AS vehicles_sum
FROM fact_accident
"""


def cube_base_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The base measures over every fact row, orphans included."""
    return _cube(spark, folder).query(
        measures=["accident_count", "duration_sum", "vehicles_sum"], non_empty=False
    )


CUBE_LEVEL_MEMBERS_SQL = """
SELECT DISTINCT year, month FROM dim_time ORDER BY year, month
"""


def cube_level_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the calendar month level with their year; no All member."""
    return _cube(spark, folder).members("month")


CUBE_PINNED_MEASURE_SQL = """
SELECT a.severity, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       CAST(SUM(CASE WHEN t.is_night = 1 THEN f.accident_count END) AS BIGINT) AS night_accidents
FROM fact_accident f JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
GROUP BY a.severity
"""


def cube_pinned_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Night accident count per severity, the night member pinned."""
    return _cube(spark, folder).query(rows=["severity"], measures=["accident_count", "night_accidents"])


CUBE_NIGHT_RATIO_DAY_SLICE_SQL = """
WITH c AS (
  SELECT l.city,
         SUM(CASE WHEN t.is_night = 0 THEN f.accident_count END) AS day_count,
         SUM(CASE WHEN t.is_night = 1 THEN f.accident_count END) AS night_count
  FROM fact_accident f JOIN dim_time t ON f.time_id = t.time_id JOIN dim_location l ON f.location_id = l.location_id
  GROUP BY l.city)
SELECT city, CAST(day_count AS BIGINT) AS accident_count,
       CAST(night_count AS DOUBLE) / NULLIF(day_count, 0) AS night_ratio
FROM c WHERE day_count IS NOT NULL
"""


def cube_night_ratio_day_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Night fraction per city under a daytime slicer; the pinned night member replaces the slice."""
    return _cube(spark, folder).query(
        rows=["city"], measures=["accident_count", "night_ratio"], slicer={"is_night": 0}
    )


CUBE_AVG_DURATION_SQL = f"""
SELECT a.severity, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       {_DSUM} / SUM(f.accident_count) AS avg_duration
FROM fact_accident f JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
GROUP BY a.severity
"""


def cube_avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Average duration per severity: duration sum over every accident counted."""
    return _cube(spark, folder).query(rows=["severity"], measures=["accident_count", "avg_duration"])


CUBE_CITY_WEATHER_FATAL_MONTH_SQL = f"""
SELECT l.city, a.weather, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       {_DSUM} / SUM(f.accident_count) AS avg_duration
{_ALL_JOINS}
WHERE a.severity = 'Fatal' AND t.year = 2024 AND t.month = 2
GROUP BY l.city, a.weather
"""


def cube_city_weather_fatal_month(spark: SparkSession, folder: str) -> DataFrame:
    """City by weather for Fatal accidents in February 2024, non-empty pairs only."""
    return _cube(spark, folder).query(
        rows=["city", "weather"],
        measures=["accident_count", "avg_duration"],
        slicer={"severity": "Fatal", "year": 2024, "month": 2},
    )


# The member the city-and-year slice is taken at; spelling variants are other members.
SLICE_CITY = "Velmora"
SLICE_YEAR = 2024

CUBE_SLICE_CITY_YEAR_SQL = f"""
SELECT a.severity, CAST(SUM(f.accident_count) AS BIGINT) AS accident_count, {_DSUM} AS duration_sum
{_ALL_JOINS}
WHERE l.city = 'Velmora' AND t.year = 2024
GROUP BY a.severity
"""


def cube_slice_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count and duration sum per severity for one city in one year."""
    return _cube(spark, folder).query(
        rows=["severity"],
        measures=["accident_count", "duration_sum"],
        slicer={"city": SLICE_CITY, "year": SLICE_YEAR},
    )


BASE_GRAIN = ["year", "month", "is_night", "is_weekend", "city", "road_type", "severity", "weather"]

CUBE_AGGREGATE_TABLE_SQL = f"""
SELECT t.year, t.month, t.is_night, t.is_weekend, l.city, l.road_type, a.severity, a.weather,
       CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       {_DSUM} AS duration_sum,
       CAST(SUM(f.vehicles_involved) AS BIGINT) AS vehicles_sum
{_ALL_JOINS}
GROUP BY ALL
"""


def cube_aggregate_table(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Store the cube at its base grain as one aggregate table, replacing the previous one.

    Reporting tools group this table instead of the fact table; every measure
    is a sum, so any coarser grouping of it equals grouping the cells.
    """
    cells = _cube(spark, folder).query(
        rows=BASE_GRAIN, measures=["accident_count", "duration_sum", "vehicles_sum"]
    )
    out = output_dir or default_output(spark, "cube_aggregate")
    cells.write.mode("overwrite").partitionBy("year").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select(*BASE_GRAIN, "accident_count", "duration_sum", "vehicles_sum")


CUBE_ALL_SUBTOTALS_SQL = f"""
SELECT CAST(GROUPING(l.city) AS VARCHAR) || CAST(GROUPING(a.severity) AS VARCHAR) || CAST(GROUPING(t.year) AS VARCHAR)
         AS grouping_level,
       l.city, a.severity, t.year,
       CAST(SUM(f.accident_count) AS BIGINT) AS accident_count,
       {_DSUM} AS duration_sum,
       ({_DSUM}) / NULLIF(SUM(f.accident_count), 0) AS avg_duration
{_ALL_JOINS}
GROUP BY CUBE (l.city, a.severity, t.year)
"""


def cube_all_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and average duration at every combination of city, severity and year."""
    return _cube(spark, folder).query(
        rows=["city", "severity", "year"],
        measures=["accident_count", "duration_sum", "avg_duration"],
        cube=True,
        level_column="grouping_level",
    )
