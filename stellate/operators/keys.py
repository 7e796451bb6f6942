"""Dense surrogate keys numbered by first appearance.

Members are numbered 1..n in order of the smallest feed position (``first_seq``)
at which they appear. A single unpartitioned window would pull every member
into one task, so the numbering is split into fixed-width ranges of
``first_seq``: rows are numbered inside each range, and each range is offset
by the number of members in all earlier ranges. A range holds at most
``bucket_width`` members because no two members share a first position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def number_by_first_seen(
    members: DataFrame,
    order_col: str,
    key_col: str,
    tie_cols: list[str] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``key_col`` numbering the rows 1..n by ascending ``order_col``.

    ``members`` holds one row per member. ``tie_cols`` only make the order
    total if two members ever share an order value.
    """
    order = [F.col(order_col)] + [F.col(c).asc_nulls_first() for c in (tie_cols or [])]
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long")
    ranged = members.withColumn("_bucket", bucket)

    within = ranged.withColumn(
        "_within", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    # One row per non-empty range; the running total over ranges is the offset.
    # This table has one row per range of width bucket_width, so it stays small
    # relative to the members, and it is joined on the range key the numbered
    # rows are already partitioned by.
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        within.join(offsets, "_bucket")
        .withColumn(key_col, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )
