"""Loading raw CSV feeds and exporting the raw feed as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.schema import RAW_COLUMNS
from stellate.sources.csv_export import CSV_TIMESTAMP_FORMAT, default_output
from stellate.sources.feed_csv import file_summary, good_records, judge_lines, quarantine, write_judged
from stellate.sources.tables import read_feed_lines, read_reports

# Reference statement of the line rules in another engine's regular expressions.
_JUDGED_LINES_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM feed_lines),
s AS (
  SELECT *, line_no > 1 AND text <> '' AS is_data,
         regexp_full_match(text, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){8}') AS shape
  FROM t),
k AS (
  SELECT *, CASE WHEN shape THEN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) END AS tok FROM s),
f AS (
  SELECT file_name, line_no, line, is_data, shape,
         list_transform(tok, lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                               ELSE x END, '')) AS v
  FROM k),
j AS (
  SELECT *, v[2] AS ts_text,
         is_data AND shape
         AND regexp_full_match(coalesce(v[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(v[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
         AND (v[7] IS NULL OR regexp_full_match(v[7], '[0-9]+(\.[0-9]+)?'))
         AND (v[8] IS NULL OR (regexp_full_match(v[8], '-?[0-9]+') AND TRY_CAST(v[8] AS INTEGER) IS NOT NULL))
         AND (v[9] IS NULL OR (regexp_full_match(v[9], '-?[0-9]+') AND TRY_CAST(v[9] AS INTEGER) IS NOT NULL)) AS good
  FROM f)
"""

FEED_CSV_INGEST_SQL = _JUDGED_LINES_SQL + r"""
SELECT file_name, line_no, v[1] AS accident_id, CAST(strptime(v[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS accident_datetime,
       v[3] AS city, v[4] AS road_type, v[5] AS weather, v[6] AS severity, CAST(v[7] AS DOUBLE) AS duration_minutes,
       CAST(v[8] AS INTEGER) AS is_night, CAST(v[9] AS INTEGER) AS vehicles_involved
FROM j WHERE good
"""

FEED_QUARANTINE_SUMMARY_SQL = _JUDGED_LINES_SQL + """
SELECT file_name, CAST(COUNT(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
       CAST(COUNT(*) FILTER (WHERE good) AS BIGINT) AS good_lines,
       CAST(COUNT(*) FILTER (WHERE is_data AND NOT good) AS BIGINT) AS bad_lines
FROM j GROUP BY file_name
"""


def ingest_feed(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Judge feed lines once and store them by outcome, replacing the previous load.

    Returns the stored good records and the stored quarantine (bad data lines
    with file, line number and text).
    """
    write_judged(judge_lines(lines), path)
    stored = lines.sparkSession.read.parquet(path)
    return good_records(stored), quarantine(stored)


def feed_csv_ingest(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Parse the CSV feed against the raw schema; store good records and the quarantine."""
    good, _ = ingest_feed(read_feed_lines(spark, folder), output_dir or default_output(spark, "feed_ingest"))
    return good


def feed_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: data lines, good lines and quarantined lines."""
    return file_summary(judge_lines(read_feed_lines(spark, folder)))


def raw_csv_frame(reports: DataFrame) -> DataFrame:
    """The nine raw columns shaped for CSV text: durations in plain decimal."""
    d = F.col("duration_minutes")
    plain = F.when(F.abs(d) < 1e7, d.cast("string")).otherwise(F.regexp_replace(F.format_number(d, 1), ",", ""))
    return reports.select(*[plain.alias(c) if c == "duration_minutes" else F.col(c) for c in RAW_COLUMNS])


def write_raw_csv(reports: DataFrame, path: str) -> str:
    """Write raw records as CSV files with one header each, replacing ``path``.

    Fields holding a comma or a double quote are quoted with inner quotes
    doubled; other text, spaces included, is written unchanged.
    """
    (
        raw_csv_frame(reports)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


CSV_HEADER = ",".join(RAW_COLUMNS)


def raw_reports_csv_export(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Export the feed's nine record columns as CSV; returns the written data lines."""
    path = write_raw_csv(read_reports(spark, folder), output_dir or default_output(spark, "raw_reports_csv"))
    return spark.read.text(path).where(F.col("value") != CSV_HEADER).select(F.col("value").alias("line"))
