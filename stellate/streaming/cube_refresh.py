"""Keeping the cube's stored aggregate current from the report stream.

Each micro-batch is reduced to the accidents whose current report it changes.
Their old values are taken out of the cells they were counted in and the new
ones added, as one row of changes per cell. The log of changes and the current
reports that they rest on become valid together, so a replayed micro-batch
neither counts twice nor works from values that it already changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellate.functions.calendar import is_weekend
from stellate.functions.numeric import tenths
from stellate.operators.batch_log import BatchLog
from stellate.operators.dedup import current_reports
from stellate.streaming.jobs import run_stream
from stellate.streaming.sources import report_stream

CELL = ["year", "month", "is_night", "is_weekend", "city", "road_type", "severity", "weather"]
# Sums with the number of values behind them: a sum of no values is null.
SUMS = ["accident_count", "duration_tenths", "durations", "vehicles", "vehicle_values"]


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS]).where("accident_count <> 0")


def cube_log(spark: SparkSession, table: str) -> BatchLog:
    """The stored aggregate: changes per cell, and the current report of each accident."""
    return BatchLog(spark, table, {"cells": _summed, "current": current_reports})


def _cell_values(reports: DataFrame) -> DataFrame:
    """What a report adds to which cell, with its accident and place in the feed."""
    happened = F.col("accident_datetime")
    known = lambda c: F.col(c).isNotNull().cast("long")
    return reports.select(
        "accident_id",
        "ingested_at",
        "source_seq",
        F.year(happened).alias("year"),
        F.month(happened).alias("month"),
        "is_night",
        is_weekend(happened).alias("is_weekend"),
        *CELL[4:],
        F.lit(1).cast("long").alias("accident_count"),
        F.coalesce(tenths("duration_minutes"), F.lit(0)).alias("duration_tenths"),
        known("duration_minutes").alias("durations"),
        F.coalesce("vehicles_involved", F.lit(0)).cast("long").alias("vehicles"),
        known("vehicles_involved").alias("vehicle_values"),
    )


def refresh_cells(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Apply a batch of deliveries, in any order of arrival, to the stored aggregate."""
    if batch_id <= log.last_batch():
        return
    rows = _cell_values(batch)
    columns = rows.columns
    rows, stored = rows.withColumn("new", F.lit(True)), log.rows("current")
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns, F.lit(False).alias("new")))
    # One shuffle, after each task has reduced its rows to one old and one new report for each accident.
    place = F.struct("ingested_at", "source_seq")
    latest = lambda side: F.max_by(F.when(side, F.struct(*columns)), F.when(side, place))
    both = rows.groupBy("accident_id").agg(latest(F.col("new")).alias("latest"), latest(~F.col("new")).alias("old"))
    at = lambda side: F.struct(f"{side}.ingested_at", f"{side}.source_seq")
    changed = F.col("latest").isNotNull() & (F.col("old").isNull() | (at("latest") > at("old")))
    # A new current report is stored with what the one that it replaces had added to its cell, as negative values.
    replaced = F.struct(*[F.col(f"old.{c}") for c in CELL], *[(-F.col(f"old.{c}")).alias(c) for c in SUMS])
    current = both.where(changed).select("latest.*", F.when(F.col("old").isNotNull(), replaced).alias("replaced"))
    log.append(batch_id, current=current, cells=_cell_changes)


def _cell_changes(current: DataFrame) -> DataFrame:
    """The changes of each cell by new current reports, from one pass over them."""
    sides = current.select(F.inline(F.array(F.struct(*CELL, *SUMS), "replaced"))).where("accident_count is not null")
    return sides.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS])


def refresh_cube_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply landed deliveries to the aggregate stored at ``table``.

    A table belongs to one checkpoint, whose batch numbers it keeps.
    """
    log = cube_log(spark, table)
    # A micro-batch reads all columns of the stream, so the long free text is left out before.
    stream = report_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger).drop("narrative")
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: refresh_cells(log, batch, batch_id))
    return run_stream(writer, checkpoint, available_now)


def read_cube_cells(spark: SparkSession, table: str) -> DataFrame:
    """The non-empty cells with accident_count, duration_sum and vehicles_sum (null without values)."""
    known = lambda count, value: F.when(F.col(count) > 0, value)
    return cube_log(spark, table).read("cells").select(
        *CELL,
        "accident_count",
        known("durations", F.col("duration_tenths") / 10.0).alias("duration_sum"),
        known("vehicle_values", F.col("vehicles")).alias("vehicles_sum"),
    )
