"""Declared schemas of the raw feed and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    "accident_id",
    "accident_datetime",
    "city",
    "road_type",
    "weather",
    "severity",
    "duration_minutes",
    "is_night",
    "vehicles_involved",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.StringType()),
        T.StructField("accident_datetime", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("duration_minutes", T.DoubleType()),
        T.StructField("is_night", T.IntegerType()),
        T.StructField("vehicles_involved", T.IntegerType()),
    ]
)

# A delivered report: the raw record plus the feed columns.
REPORT_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("narrative", T.StringType()),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DIM_TIME_SCHEMA = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("full_datetime", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_night", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("road_type", T.StringType()),
    ]
)

DIM_ACCIDENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("accident_type_id", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("weather", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "accident_id",
    "time_id",
    "location_id",
    "accident_type_id",
    "duration_minutes",
    "vehicles_involved",
    "accident_count",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.StringType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("accident_type_id", T.LongType()),
        T.StructField("duration_minutes", T.DoubleType()),
        T.StructField("vehicles_involved", T.IntegerType()),
        T.StructField("accident_count", T.IntegerType()),
    ]
)

STAR_TABLES = ("dim_time", "dim_location", "dim_accident_type", "fact_accident")
