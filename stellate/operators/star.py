"""The star schema: four tables, joins over them, and builders from the feed.

Dimensions are small by construction: ``dim_time`` has one row per hour of
the covered span, the other two one row per observed attribute pair. Before a
dimension is broadcast its row count is checked against ``max_broadcast_rows``;
a larger dimension is joined by a shuffle instead (and adaptive execution can
still split skewed keys). The fact table is never broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.calendar import day_name, hour_key, is_weekend
from stellate.operators.keys import number_by_first_seen
from stellate.sources.tables import read_table

# Largest dimension that is broadcast to every task. A dimension of 2 million
# rows of a few columns stays well below Spark's broadcast limits.
MAX_BROADCAST_ROWS = 2_000_000

DIMENSIONS = {
    "time": ("dim_time", "time_id"),
    "location": ("dim_location", "location_id"),
    "accident_type": ("dim_accident_type", "accident_type_id"),
}


def count_bounded(frames: dict[str, DataFrame], limit: int) -> dict[str, int]:
    """Row counts of small tables, each read up to ``limit + 1`` rows, in one job."""
    if not frames:
        return {}
    parts = [df.select(F.lit(name).alias("_t")).limit(limit + 1) for name, df in frames.items()]
    rows = reduce(DataFrame.unionByName, parts).groupBy("_t").count().collect()
    found = {r["_t"]: r["count"] for r in rows}
    return {name: found.get(name, 0) for name in frames}


def checked_broadcast(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the counted rows are within the limit."""
    return F.broadcast(df) if rows <= limit else df


@dataclass
class Star:
    """The fact table and its three dimensions."""

    fact: DataFrame
    dim_time: DataFrame
    dim_location: DataFrame
    dim_accident_type: DataFrame
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    _sizes: dict[str, int] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        """The four tables stored under ``folder``."""
        return cls(
            fact=read_table(spark, folder, "fact_accident"),
            dim_time=read_table(spark, folder, "dim_time"),
            dim_location=read_table(spark, folder, "dim_location"),
            dim_accident_type=read_table(spark, folder, "dim_accident_type"),
        )

    def table(self, name: str) -> DataFrame:
        return {
            "fact_accident": self.fact,
            "dim_time": self.dim_time,
            "dim_location": self.dim_location,
            "dim_accident_type": self.dim_accident_type,
        }[name]

    def dimension_rows(self, dim: str) -> int:
        """Row count of a dimension, counted up to the broadcast limit plus one."""
        names = [d for d in DIMENSIONS if d not in self._sizes]
        if names:
            self._sizes.update(
                count_bounded(
                    {d: self.table(DIMENSIONS[d][0]) for d in names}, self.max_broadcast_rows
                )
            )
        return self._sizes[dim]

    def dimension(self, dim: str) -> DataFrame:
        """A dimension, hinted for broadcast when its size has been checked."""
        rows = self.dimension_rows(dim)
        return checked_broadcast(self.table(DIMENSIONS[dim][0]), rows, self.max_broadcast_rows)

    def rows(self, *dims: str, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows inner-joined to the named dimensions only.

        Repeated fact rows all count; a row whose key is missing from a joined
        dimension drops out. Unused dimensions are not joined, because Spark
        keeps an inner join to a stored table even when none of its columns
        are used.
        """
        out = self.fact if fact is None else fact
        for dim in dims:
            _, key = DIMENSIONS[dim]
            out = out.join(self.dimension(dim), key, "inner")
        return out

    def flat(self) -> DataFrame:
        """Fact rows joined to all three dimensions."""
        return self.rows("time", "location", "accident_type")


FLAT_COLUMNS = [
    "accident_id",
    "duration_minutes",
    "vehicles_involved",
    "full_datetime",
    "year",
    "month",
    "hour",
    "day_of_week",
    "is_night",
    "is_weekend",
    "city",
    "road_type",
    "severity",
    "weather",
]


def flatten(star: Star) -> DataFrame:
    """One wide row per fact row surviving all three joins; keys, day and count dropped."""
    return star.flat().select(*FLAT_COLUMNS)


# --------------------------------------------------------------------------
# Builders: from delivered reports to dimensions and facts.
# --------------------------------------------------------------------------


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Equality on every column where null matches null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def checked_time(reports: DataFrame, ts: str = "accident_datetime") -> Column:
    """The hour key, failing the job with a clear error on a null timestamp."""
    return F.when(
        F.col(ts).isNull(),
        F.raise_error(F.lit(f"{ts} is null; the star cannot be built from a report without a timestamp")),
    ).otherwise(hour_key(ts))


def build_dim_time(reports: DataFrame) -> DataFrame:
    """One row per observed hour; its first report supplies the timestamp and night flag.

    The reports are reduced to one row per hour by a hash aggregate (map-side
    partial step included) before any calendar column is computed.
    """
    hours = (
        reports.select(
            checked_time(reports).alias("time_id"), "accident_datetime", "is_night", "source_seq"
        )
        .groupBy("time_id")
        .agg(
            F.min_by("accident_datetime", "source_seq").alias("full_datetime"),
            F.min_by("is_night", "source_seq").alias("is_night"),
        )
    )
    ts = F.col("full_datetime")
    return hours.select(
        "time_id",
        "full_datetime",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        day_name(ts).alias("day_of_week"),
        F.col("is_night").cast("int").alias("is_night"),
        is_weekend(ts).alias("is_weekend"),
    )


def build_pair_dimension(reports: DataFrame, attrs: list[str], key_col: str) -> DataFrame:
    """Distinct attribute tuples numbered 1..n by the smallest ``source_seq`` of each.

    Nulls are members and text is compared exactly.
    """
    members = reports.groupBy(*attrs).agg(F.min("source_seq").alias("_first_seq"))
    numbered = number_by_first_seen(members, "_first_seq", key_col, tie_cols=attrs)
    return numbered.select(key_col, *attrs)


def build_dim_location(reports: DataFrame) -> DataFrame:
    return build_pair_dimension(reports, ["city", "road_type"], "location_id")


def build_dim_accident_type(reports: DataFrame) -> DataFrame:
    return build_pair_dimension(reports, ["severity", "weather"], "accident_type_id")


def attach_key(rows: DataFrame, dim: DataFrame, attrs: list[str], key_col: str, dim_rows: int) -> DataFrame:
    """Left-join a dimension key onto rows by null-safe equality on ``attrs``.

    The dimension must have been counted (``dim_rows``); it is broadcast when
    within the limit, so the rows are not shuffled.
    """
    d = checked_broadcast(dim.select(key_col, *[F.col(a).alias(f"_d_{a}") for a in attrs]), dim_rows)
    cond = reduce(lambda a, b: a & b, [rows[a].eqNullSafe(d[f"_d_{a}"]) for a in attrs])
    return rows.join(d, cond, "left").drop(*[f"_d_{a}" for a in attrs])


def build_fact(reports: DataFrame, dim_location: DataFrame, dim_accident_type: DataFrame, dim_rows: dict[str, int]) -> DataFrame:
    """One fact row per report: keys swapped in, measures copied, count 1."""
    keyed = attach_key(reports, dim_location, ["city", "road_type"], "location_id", dim_rows["dim_location"])
    keyed = attach_key(keyed, dim_accident_type, ["severity", "weather"], "accident_type_id", dim_rows["dim_accident_type"])
    return keyed.select(
        "accident_id",
        checked_time(keyed).alias("time_id"),
        F.col("location_id").cast("long"),
        F.col("accident_type_id").cast("long"),
        "duration_minutes",
        "vehicles_involved",
        F.lit(1).cast("int").alias("accident_count"),
    )
