"""Every version of a record with the period in which it was valid.

Deliveries of a record that change nothing start no version. The history grows by
increments of deliveries: an increment is compared with the versions that are
still open, and stores only the versions that it starts or closes. Nothing
stored is rewritten, and a ledger, written last, makes an increment's rows
valid: a stopped load is simply run again.

A record may hold any share of the deliveries. Records with very many of them are
cut by day of arrival; what continues over a cut is settled on one row per
record and day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.calendar import calendar_day
from stellate.operators.dedup import last_of_few
from stellate.operators.merge import publish_state, read_state
from stellate.operators.star import checked_broadcast, count_bounded
from stellate.operators.star_store import write_counted
from stellate.session import scratch_path

# Records with more deliveries than this in one increment are cut by day.
CROWDED = 100_000
BROADCAST_ROWS = 1_000_000


def crowded_records(deliveries: DataFrame, key: str, crowded: int = CROWDED) -> tuple[DataFrame, int]:
    """The keys of records with more than ``crowded`` deliveries, as ``_key``, and their number."""
    many = deliveries.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > crowded).select(F.col(key).alias("_key"))
    return many, count_bounded({"crowded": many}, BROADCAST_ROWS)["crowded"]


def number_versions(rows: DataFrame, key: str, content: list[str], many: DataFrame | None = None, size: int = 0) -> DataFrame:
    """The rows that start a version: key, content, version_no, valid_from, valid_to and ``known``.

    ``rows`` has the key, the content columns, ingested_at, source_seq and
    ``version_no``: the number of a version stored earlier, which comes first and
    is ``known``, or null for a new delivery. A delivery starts a version if its
    content differs from that of the delivery before it; null equals null. Of
    several known versions, the newest counts. ``many`` has the keys of ``size``
    crowded records, each with one known version at most.
    """
    part = F.lit(None).cast("date")
    if size:
        rows = rows.join(checked_broadcast(many, size, BROADCAST_ROWS), F.col(key) == F.col("_key"), "left")
        part = F.when(F.col("_key").isNotNull(), calendar_day("ingested_at"))
    # The content comes last, so that copies of a delivery follow each other and start nothing.
    order = [F.col("version_no").asc_nulls_last(), F.col("ingested_at"), F.col("source_seq"), *[F.col(c) for c in content]]
    same = Window.partitionBy(key, "_part").orderBy(*order)
    values = F.struct(*content)
    starts = F.col("version_no").isNotNull() | F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))
    changes = (
        rows.withColumn("_part", part)
        .withColumns({"_before": F.lag(values).over(same), "_newer": F.lead("version_no").over(same)})
        .where(F.col("_newer").isNull() & starts)
        .withColumns({"_place": F.row_number().over(same), "_stored": F.coalesce(F.max("version_no").over(same) - 1, F.lit(0))})
    )
    if size:
        # One row for each crowded record and day.
        first = F.col("_place") == 1
        days = (
            changes.where("_part is not null")
            .groupBy(key, "_part")
            .agg(
                F.min_by(values, "_place").alias("_first"),
                F.max_by(values, "_place").alias("_last"),
                (F.count("*") + F.max("_stored")).alias("_n"),
                F.min(F.when(first, F.col("ingested_at"))).alias("_begins"),
                F.min(F.when(F.col("_place") == 2, F.col("ingested_at"))).alias("_second"),
            )
        )
        by_day = Window.partitionBy(key).orderBy("_part")
        days = days.withColumn("_continues", F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(by_day)), F.lit(False)).cast("int"))
        begins = F.when(F.col("_continues") == 1, F.col("_second")).otherwise(F.col("_begins"))
        later = by_day.rowsBetween(1, Window.unboundedFollowing)
        days = days.select(
            F.col(key).alias("_k"),
            F.col("_part").alias("_p"),
            "_continues",
            F.coalesce(F.sum(F.col("_n") - F.col("_continues")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
            F.min(begins).over(later).alias("_next"),
        )
        changes = changes.join(days, (F.col(key) == F.col("_k")) & (F.col("_part") == F.col("_p")), "left")
        changes = changes.where(~((F.coalesce("_continues", F.lit(0)) == 1) & first))
    else:
        changes = changes.withColumns({"_continues": F.lit(0), "_earlier": F.lit(0), "_next": F.lit(None).cast("timestamp_ntz")})
    number = F.col("_place") + F.col("_stored") + F.coalesce(F.col("_earlier") - F.col("_continues"), F.lit(0))
    return changes.select(
        key,
        *content,
        number.cast("int").alias("version_no"),
        F.col("ingested_at").alias("valid_from"),
        F.coalesce(F.lead("ingested_at").over(same), "_next").alias("valid_to"),
        F.col("version_no").isNotNull().alias("known"),
    )


class VersionHistory:
    """A stored history of records, extended one increment at a time."""

    def __init__(self, spark: SparkSession, target: str, key: str, content: list[str]):
        self.spark, self.target, self.key, self.content = spark, target, key, content

    def _stored(self, kind: str) -> DataFrame | None:
        state = read_state(self.spark, self.target)
        if state is None:
            return None
        return self.spark.read.parquet(*[f"{self.target}/{kind}/{folder}" for folder in state["folders"]])

    def load(self, deliveries: DataFrame, increment: str, crowded: int = CROWDED) -> None:
        """Add ``deliveries``, all of which arrived after those of earlier increments.

        They need the key, the content columns, source_seq and ingested_at; rows
        with the same source_seq are copies. An increment that is already in the
        history changes nothing.
        """
        state = read_state(self.spark, self.target) or {"increments": [], "folders": [], "state": -1}
        if increment in state["increments"]:
            return
        staged = scratch_path(self.spark, "deliveries")
        deliveries = deliveries.select(self.key, *self.content, "ingested_at", "source_seq")
        count = write_counted(deliveries, staged, "deliveries")
        new = self.spark.read.schema(deliveries.schema).parquet(staged)
        known, many, size = self._stored("open"), None, 0
        if known is not None:
            known = known.join(new.select(self.key).distinct(), self.key, "left_semi")
        if count > crowded:
            many, size = crowded_records(new, self.key, crowded)
        if size:
            # One record may have any number of copies, so they go before its deliveries meet.
            new, known = new.distinct(), None if known is None else last_of_few(known, self.key, "version_no")
        rows = new.withColumn("version_no", F.lit(None).cast("int"))
        if known is not None:
            rows = rows.unionByName(
                known.withColumnRenamed("valid_from", "ingested_at").withColumn("source_seq", F.lit(None).cast("long"))
            )
        versions = number_versions(rows, self.key, self.content, many, size)
        folder = uuid.uuid4().hex
        staged = scratch_path(self.spark, "versions")
        versions.write.parquet(staged)
        versions = self.spark.read.schema(versions.schema).parquet(staged)
        closed, open_ = versions.where("valid_to is not null"), versions.where("valid_to is null and not known")
        closed.drop("known").write.parquet(f"{self.target}/closed/{folder}")
        open_.drop("known", "valid_to").write.parquet(f"{self.target}/open/{folder}")
        publish_state(
            self.spark, self.target, state["state"] + 1,
            {"increments": [*state["increments"], increment], "folders": [*state["folders"], folder]},
        )

    def table(self) -> DataFrame:
        """All versions: the key, version_no, content, valid_from, valid_to and is_current."""
        closed = self._stored("closed")
        if closed is None:
            raise FileNotFoundError(f"no increment was loaded into {self.target}")
        current = last_of_few(self._stored("open"), self.key, "version_no").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        return closed.withColumn("is_current", F.lit(0)).unionByName(current.withColumn("is_current", F.lit(1))).select(
            self.key, "version_no", *self.content, "valid_from", "valid_to", "is_current"
        )
