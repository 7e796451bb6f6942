"""Storing the star schema as one load of four tables.

A full load writes all four tables into a new folder ``loads/<load id>`` and
only then publishes the load id by appending a one-line pointer file. Readers
take the newest published id, so they see either the previous load or the new
one, never a mix. Appending a file is the atomic step: Spark commits a
write's files only when the write job succeeds.

The dimensions are built from one pass over the reports: a grouping-sets
aggregate computes the first report of every hour and the first appearance
of every attribute pair together, with a map-side partial step, so the feed
is scanned twice per load (members, then facts) rather than four times.
"""

from __future__ import annotations

import datetime
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stellate.functions.calendar import day_name, is_weekend
from stellate.operators.keys import number_by_first_seen
from stellate.operators.star import Star, build_fact, checked_time
from stellate.schema import STAR_TABLES
from stellate.session import path_exists, scratch_path

log = logging.getLogger(__name__)

_MEMBER_COLS = ["time_id", "city", "road_type", "severity", "weather"]
_SETS = {"time": ["time_id"], "location": ["city", "road_type"], "accident_type": ["severity", "weather"]}


def _grouping_id(group: list[str]) -> int:
    """Spark's grouping_id for a set: one bit per column left out, first column highest."""
    gid = 0
    for col in _MEMBER_COLS:
        gid = (gid << 1) | (0 if col in group else 1)
    return gid


def dimension_members(reports: DataFrame) -> DataFrame:
    """First appearance of every hour and attribute pair, in one aggregate."""
    rows = reports.select(
        checked_time(reports).alias("time_id"),
        "city",
        "road_type",
        "severity",
        "weather",
        "accident_datetime",
        "is_night",
        "source_seq",
    )
    return rows.groupingSets(list(_SETS.values()), *_MEMBER_COLS).agg(
        F.min("source_seq").alias("first_seq"),
        F.min_by("accident_datetime", "source_seq").alias("full_datetime"),
        F.min_by("is_night", "source_seq").alias("is_night"),
        F.grouping_id().alias("_gid"),
    )


def members_of(members: DataFrame, dim: str) -> DataFrame:
    return members.where(F.col("_gid") == _grouping_id(_SETS[dim]))


def dim_time_from_members(members: DataFrame) -> DataFrame:
    ts = F.col("full_datetime")
    return members_of(members, "time").select(
        "time_id",
        "full_datetime",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        day_name(ts).alias("day_of_week"),
        F.col("is_night").cast("int").alias("is_night"),
        is_weekend(ts).alias("is_weekend"),
    )


def pair_dimension_from_members(members: DataFrame, dim: str, key: str, offset: int = 0) -> DataFrame:
    attrs = _SETS[dim]
    numbered = number_by_first_seen(members_of(members, dim), "first_seq", key, tie_cols=attrs)
    return numbered.select((F.col(key) + F.lit(offset)).cast("long").alias(key), *attrs)


@dataclass
class StarLoad:
    """A published load: where it is and how many rows each table has."""

    folder: str
    row_counts: dict[str, int]

    def star(self, spark: SparkSession) -> Star:
        return Star.read(spark, self.folder)


def write_counted(df: DataFrame, path: str, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return its row count, observed during the write."""
    obs = Observation(name)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def new_load_id() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, target: str, load_id: str) -> None:
    """Append the pointer that makes ``load_id`` the current load."""
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").text(
        f"{target}/_published"
    )


def current_load(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest published load under ``target``, if any."""
    if not path_exists(spark, f"{target}/_published"):
        return None
    ids = spark.read.text(f"{target}/_published").agg(F.max("value").alias("id")).first()
    return f"{target}/loads/{ids['id']}" if ids and ids["id"] else None


def read_stored_star(spark: SparkSession, target: str) -> Star:
    folder = current_load(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no star load has been published under {target}")
    return Star.read(spark, folder)


def build_star(reports: DataFrame, target: str) -> StarLoad:
    """Build the four tables from ``reports`` and publish them as one load.

    A report without a timestamp fails the first job with a clear error,
    before anything is published.
    """
    spark = reports.sparkSession
    load_id = new_load_id()
    folder = f"{target}/loads/{load_id}"

    members_path = scratch_path(spark, "star_members")
    dimension_members(reports).write.parquet(members_path)
    members = spark.read.parquet(members_path)

    counts: dict[str, int] = {}
    counts["dim_time"] = write_counted(dim_time_from_members(members), f"{folder}/dim_time.parquet", "dim_time")
    counts["dim_location"] = write_counted(
        pair_dimension_from_members(members, "location", "location_id"), f"{folder}/dim_location.parquet", "dim_location"
    )
    counts["dim_accident_type"] = write_counted(
        pair_dimension_from_members(members, "accident_type", "accident_type_id"),
        f"{folder}/dim_accident_type.parquet",
        "dim_accident_type",
    )
    dim_location = spark.read.parquet(f"{folder}/dim_location.parquet")
    dim_accident_type = spark.read.parquet(f"{folder}/dim_accident_type.parquet")
    fact = build_fact(reports, dim_location, dim_accident_type, counts)
    counts["fact_accident"] = write_counted(fact, f"{folder}/fact_accident.parquet", "fact_accident")
    publish(spark, target, load_id)
    for name in STAR_TABLES:
        log.info("%s: %d rows", name, counts[name])
    return StarLoad(folder, counts)
