"""CSV sinks for reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.session import work_dir

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing whatever is at ``path``.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` and nulls as empty
    fields. Text is written unchanged, outer spaces included; quotes inside a
    quoted field are doubled. ``single_file`` is for small reports only: it merges the
    partitions (keeping their order) into one part file.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def default_output(spark: SparkSession, name: str) -> str:
    """Where a named output goes when the caller names no folder."""
    return f"{work_dir(spark)}/stellate-output/{name}"
