"""Choosing one report per accident, or one row per delivery.

Rows that share a ``source_seq`` are copies of one delivery. Resends and
corrections of an accident carry their own ``source_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deliveries(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``source_seq``, keeping ``columns``.

    Copies agree in every column, so a distinct over the pruned columns is the
    same as a distinct on ``source_seq``; it runs as a hash aggregate with a
    map-side partial step.
    """
    cols = ["source_seq"] + [c for c in (columns or reports.columns) if c != "source_seq"]
    return reports.select(*cols).distinct()


def first_reports(reports: DataFrame, key: str = "accident_id") -> DataFrame:
    """Per ``key``, the delivery with the smallest ``source_seq``."""
    w = Window.partitionBy(key).orderBy(F.col("source_seq").asc())
    return reports.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_reports(reports: DataFrame, key: str = "accident_id") -> DataFrame:
    """Per ``key``, the delivery with the latest ``ingested_at``, ties to the larger ``source_seq``."""
    w = Window.partitionBy(key).orderBy(F.col("ingested_at").desc(), F.col("source_seq").desc())
    return reports.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_of_few(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Per ``key``, the last row by ``order``, nulls first, where no key has many rows.

    They are sorted once, after the shuffle: reducing them before it would take
    a sort of its own and hardly leave fewer.
    """
    later = F.lead(F.lit(True)).over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_later", later).where("_later is null").drop("_later")
