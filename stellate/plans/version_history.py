"""The history of accident reports: what was known about each accident, and when."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.history import CROWDED, VersionHistory
from stellate.plans.star_jobs import ingest_year_cuts
from stellate.schema import RAW_COLUMNS
from stellate.session import scratch_path
from stellate.sources.tables import read_reports

CONTENT = [c for c in RAW_COLUMNS if c != "accident_id"]

_RAW = ", ".join(CONTENT)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in CONTENT)
REPORT_VERSION_HISTORY_SQL = f"""
WITH deliveries AS (SELECT DISTINCT source_seq, ingested_at, accident_id, {_RAW} FROM accident_reports),
starts AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR {_CHANGED} AS starts FROM deliveries
  WINDOW w AS (PARTITION BY accident_id ORDER BY ingested_at, source_seq)),
versions AS (
  SELECT *, LEAD(ingested_at) OVER v AS valid_to, ROW_NUMBER() OVER v AS n, COUNT(*) OVER (PARTITION BY accident_id) AS last
  FROM starts WHERE starts
  WINDOW v AS (PARTITION BY accident_id ORDER BY ingested_at, source_seq))
SELECT accident_id, CAST(n AS INTEGER) AS version_no, {_RAW}, ingested_at AS valid_from, valid_to,
       CASE WHEN n = last THEN 1 ELSE 0 END AS is_current
FROM versions
"""


def load_history(
    reports: DataFrame, target: str, cuts: list[datetime.datetime], crowded: int = CROWDED
) -> VersionHistory:
    """The history of ``reports`` below ``target``, loaded in increments cut at ascending ingested_at."""
    history = VersionHistory(reports.sparkSession, target, "accident_id", CONTENT)
    edges = [None, *sorted(cuts), None]
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        part = reports
        if low is not None:
            part = part.where(F.col("ingested_at") >= F.lit(low))
        if high is not None:
            part = part.where(F.col("ingested_at") < F.lit(high))
        history.load(part, f"{i:06d}", crowded)
    return history


def report_version_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every version of each accident's report with its period, loaded year by year of arrival."""
    reports = read_reports(spark, folder)
    return load_history(reports, target or scratch_path(spark, "report_history"), ingest_year_cuts(reports)).table()
