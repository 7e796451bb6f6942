"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.schema import (
    DIM_ACCIDENT_TYPE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_TIME_SCHEMA,
    FACT_SCHEMA,
    FEED_LINE_SCHEMA,
    REPORT_SCHEMA,
)

_SCHEMAS = {
    "accident_reports": REPORT_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "fact_accident": FACT_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_accident_type": DIM_ACCIDENT_TYPE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table read against its declared schema (no inference)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered accident reports."""
    return read_table(spark, folder, "accident_reports")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The physical lines of the CSV feed files."""
    return read_table(spark, folder, "feed_lines")
