"""Streaming sources: landed report files, landed CSV feed files, and the
deduplicated raw table as a stream of its new files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from stellate.schema import REPORT_SCHEMA
from stellate.sources.feed_csv import lines_of_files

# Rows of the stored raw table are grouped by ranges of source_seq of this width.
SEQ_RANGE_WIDTH = 1 << 20
# A task writes whole slices of a range, so a micro-batch adds few files to each range.
SEQ_SLICE_WIDTH = 1 << 18

RAW_TABLE_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("seq_range", T.LongType())])


def _limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """Micro-batches of at most so many files, or so many bytes; Spark allows one of the two.

    A micro-batch has a fixed cost. Where feeds deliver many small files, a limit
    in bytes keeps the number of micro-batches in proportion to the data.
    """
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def report_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries landing as Parquet files under ``landing``."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true")
    return _limited(reader, max_files_per_trigger, max_bytes_per_trigger).parquet(landing)


def raw_table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of the deduplicated raw table, as a stream of deliveries."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table)


def feed_file_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of CSV feed files landing anywhere below ``landing``.

    Each file is read whole, so it is processed once, in one micro-batch.
    ``file_name`` is the file's path relative to the landing folder.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    files = _limited(reader, max_files_per_trigger, max_bytes_per_trigger).load(landing)
    root = _strip_scheme(landing).rstrip("/") + "/"
    # Paths come percent-encoded; a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, _SCHEME_PATTERN, "")
    named = files.select(F.substring(path, len(root) + 1, 1 << 30).alias("file_name"), "value")
    return lines_of_files(named)


# A URI scheme and authority, such as "file:" or "hdfs://namenode:8020".
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME_PATTERN, "", path)
