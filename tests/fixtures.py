"""Small hand-built report tables.

The accident rows are made up for the tests: eight reports covering both
night boundaries, a weekend, a shared hour, a leap day, the same month in two
years, a city with no night rows, a sort tie and a rounding tie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stellate.schema import REPORT_SCHEMA

HAND_ROWS = [
    ("ACC-000000", "2025-01-03 21:00:00", "Hanoi", "Highway", "Rain", "Severe", 80.0, 0, 2),
    ("ACC-000001", "2025-01-03 22:00:00", "Hanoi", "Highway", "Rain", "Severe", 100.0, 1, 3),
    ("ACC-000002", "2025-01-04 05:00:00", "Da Nang", "Bridge", "Fog", "Minor", 20.2, 1, 1),
    ("ACC-000003", "2025-01-04 05:00:00", "Hanoi", "Bridge", "Clear", "Minor", 20.3, 1, 1),
    ("ACC-000004", "2025-01-05 06:00:00", "Can Tho", "Residential", "Clear", "Moderate", 45.0, 0, 2),
    ("ACC-000005", "2024-02-29 00:00:00", "Da Nang", "Bridge", "Storm", "Severe", 120.0, 1, 4),
    ("ACC-000006", "2024-01-15 17:00:00", "Can Tho", "Highway", "Clear", "Fatal", 5.0, 0, 4),
    ("ACC-000007", "2025-12-31 12:00:00", "Da Nang", "Bridge", "Rain", "Severe", 60.0, 0, 2),
]


def report_rows(raw: list[tuple]) -> list[tuple]:
    """Add feed columns: position in the list as source_seq, arrival a minute later."""
    out = []
    for seq, r in enumerate(raw):
        ts = dt.datetime.fromisoformat(r[1]) if r[1] else None
        arrived = (ts or dt.datetime(2026, 1, 1)) + dt.timedelta(minutes=1)
        out.append((r[0], ts, *r[2:], seq, arrived, None))
    return out


def reports_frame(spark: SparkSession, raw: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report_rows(raw), REPORT_SCHEMA)


def write_reports(spark: SparkSession, raw: list[tuple], folder: str) -> str:
    reports_frame(spark, raw).coalesce(1).write.mode("overwrite").parquet(f"{folder}/accident_reports.parquet")
    return folder
