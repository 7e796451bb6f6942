"""Streaming jobs: exactly-once ingestion, current-report upserts and running
aggregates, each resumable from its checkpoint.

Exactly once, by construction:

* Report ingestion appends only deliveries whose ``source_seq`` is not yet in
  the stored raw table. A replayed micro-batch finds its rows already stored
  and appends nothing. No state is kept in the stream and no row is dropped
  for lateness.
* The running aggregates read the deduplicated raw table as a stream, keep
  one state entry per output key, and upsert absolute totals, so a replay
  rewrites the same values.
* Current reports are appended batch by batch, reduced to what counts; the table
  knows its last valid batch and skips a replayed one.
* Landed CSV files go through the Parquet file sink, whose commit log makes
  each micro-batch visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellate.functions.calendar import calendar_day, hour_start
from stellate.functions.numeric import half_up_pct
from stellate.operators.batch_log import FOLD_AFTER, BatchLog
from stellate.operators.dedup import last_of_few
from stellate.operators.merge import read_upserted, replace_by_key, upsert
from stellate.plans.feed_checks import is_late
from stellate.plans.star_jobs import CURRENT_COLUMNS, latest_delivery_per_accident
from stellate.schema import REPORT_SCHEMA
from stellate.session import path_exists
from stellate.sources.feed_csv import JUDGED_COLUMNS, judge_lines
from stellate.streaming.sources import (
    RAW_TABLE_SCHEMA,
    SEQ_RANGE_WIDTH,
    SEQ_SLICE_WIDTH,
    feed_file_stream,
    raw_table_stream,
    report_stream,
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


def run_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------
# Ingestion
# --------------------------------------------------------------------------


def append_new_deliveries(table: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that appends deliveries not yet stored in ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = lambda width: F.floor(F.col("source_seq") / width).cast("long")
        rows = batch.select(*REPORT_COLUMNS, part(SEQ_RANGE_WIDTH).alias("seq_range"), F.lit(False).alias("stored"))
        if path_exists(spark, table):
            # A batch covers a stretch of the feed, so its ends prune the stored ranges.
            low, high = rows.agg(F.min("seq_range"), F.max("seq_range")).first()
            if low is None:
                return
            stored = (
                spark.read.schema(RAW_TABLE_SCHEMA).parquet(table)
                .where(F.col("seq_range").between(low, high))
                .select("seq_range", "source_seq", F.lit(True).alias("stored"))
            )
            rows = rows.unionByName(stored, allowMissingColumns=True)
        # The one shuffle: copies and stored numbers meet in the task that writes their slice.
        placed = rows.withColumn("slice", part(SEQ_SLICE_WIDTH)).repartition("slice").distinct()
        same = Window.partitionBy("seq_range", "slice", "source_seq")
        known = placed.withColumn("known", F.max("stored").over(same) & F.col("source_seq").isNotNull())
        new = known.where(~F.col("known")).select(*REPORT_COLUMNS, "seq_range")
        new.write.mode("append").partitionBy("seq_range").parquet(table)

    return write


def ingest_reports(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest landed deliveries into ``table``, one row per ``source_seq``."""
    stream = report_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    return run_stream(stream.writeStream.foreachBatch(append_new_deliveries(table)), checkpoint, available_now)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(table).select(*REPORT_COLUMNS)


def ingest_feed_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Judge every line of every landed CSV file and store it by status.

    Good lines become typed raw records, bad data lines the quarantine.
    """
    judged = judge_lines(feed_file_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)).select(*JUDGED_COLUMNS)
    writer = judged.writeStream.format("parquet").partitionBy("status").option("path", table)
    return run_stream(writer, checkpoint, available_now)


# --------------------------------------------------------------------------
# Current reports
# --------------------------------------------------------------------------


def upsert_current_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fold_after: int = FOLD_AFTER,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add each micro-batch of landed deliveries to the current-reports table.

    A micro-batch costs what it holds: it is reduced to each accident's latest
    delivery and appended. Every ``fold_after`` batches, the table is reduced to
    one row per accident. A table belongs to one checkpoint.
    """
    # A micro-batch reads all columns of the stream, so the long free text is left out before.
    stream = report_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger).select(*CURRENT_COLUMNS)
    log = current_log(spark, table, fold_after)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Readers count distinct pairs, so copies within a batch need no shuffle of their own.
        log.append(batch_id, current=latest_delivery_per_accident(batch), seen=batch.select("accident_id", "source_seq"))

    return run_stream(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def current_log(spark: SparkSession, table: str, fold_after: int = FOLD_AFTER) -> BatchLog:
    """Each accident's current delivery, and every (accident_id, source_seq) seen."""
    # Every batch holds one delivery of an accident at most.
    latest = lambda rows: last_of_few(rows, "accident_id", "ingested_at", "source_seq")
    return BatchLog(spark, table, {"current": latest, "seen": DataFrame.distinct}, fold_after)


def read_current_stream(spark: SparkSession, table: str) -> DataFrame:
    """The current report of each accident with its number of distinct deliveries."""
    log = current_log(spark, table)
    versions = log.read("seen").groupBy("accident_id").agg(F.count(F.lit(1)).alias("version_count"))
    return log.read("current").join(versions, "accident_id").select(*CURRENT_COLUMNS, "version_count")


# --------------------------------------------------------------------------
# Running aggregates over the deduplicated raw table
# --------------------------------------------------------------------------


def _totals(
    spark: SparkSession,
    aggregated: DataFrame,
    keys: list[str],
    table: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, batch, keys, replace_by_key(keys))

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write)
    return run_stream(writer, checkpoint, available_now)


def hourly_counts_stream(spark: SparkSession, raw_table: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Deliveries per city and accident hour, late arrivals included."""
    rows = raw_table_stream(spark, raw_table)
    agg = rows.groupBy("city", hour_start("accident_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("report_count")
    )
    return _totals(spark, agg, ["city", "hour_start"], table, checkpoint, available_now)


def night_share_stream(spark: SparkSession, raw_table: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running deliveries and night deliveries per city."""
    rows = raw_table_stream(spark, raw_table)
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_reports"), F.sum("is_night").cast("long").alias("night_reports")
    )
    return _totals(spark, agg, ["city"], table, checkpoint, available_now)


def read_night_share(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table).select(
        "city", "total_reports", "night_reports", half_up_pct("night_reports", "total_reports").alias("night_pct")
    )


def late_arrivals_stream(spark: SparkSession, raw_table: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per arrival date: deliveries, and those arriving more than a day after the accident."""
    rows = raw_table_stream(spark, raw_table)
    agg = rows.groupBy(calendar_day("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count(F.when(is_late(), F.lit(1))).alias("late")
    )
    return _totals(spark, agg, ["arrival_date"], table, checkpoint, available_now)


def read_totals(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return read_upserted(spark, table).select(*columns)


def watermarked_hourly_counts_stream(
    spark: SparkSession,
    raw_table: str,
    table: str,
    checkpoint: str,
    lateness: str = "24 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly counts per city, each hour final once the watermark passes it.

    Reports arriving after their hour is final are dropped; state is kept
    only for hours still open, so it stays bounded.
    """
    rows = raw_table_stream(spark, raw_table)
    ts = F.col("accident_datetime")
    # Watermarks need a zone-aware event time: read the zone-less value as UTC.
    event_time = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )
    agg = (
        rows.withColumn("_event_time", event_time)
        .withWatermark("_event_time", lateness)
        .groupBy("city", F.window("_event_time", "1 hour").alias("w"), hour_start(ts).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("report_count"))
        .select("city", "hour_start", "report_count")
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", table)
    return run_stream(writer, checkpoint, available_now)
