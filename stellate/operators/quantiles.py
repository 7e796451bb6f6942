"""Exact and approximate duration statistics per group.

Exact percentiles need every value of a group. Instead of sending rows, the
rows are first reduced to (group, value, count) with a hash aggregate, whose
map-side step collapses repeated values before the shuffle and spreads a hot
group over many tasks by value. ``percentile`` then runs with the count as its
frequency, so its state per group holds one entry per distinct value.
Durations carry one decimal, which bounds the distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.numeric import half_up_mean_tenths, snap_half_even_tenth, tenths
from stellate.session import scratch_path


def duration_stats(rows: DataFrame, keys: list[str], value: str = "duration_minutes") -> DataFrame:
    """Per group: accident_count (all rows), the non-null count and tenths sum,
    min, max and the exact 0.5 and 0.9 quantiles of ``value``.

    Columns: keys..., accident_count, m, sum_tenths, min_value, max_value, q50, q90.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(value)
    agg = counted.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("accident_count"),
        F.sum(F.when(v.isNotNull(), F.col("_n"))).cast("long").alias("m"),
        F.sum(tenths(v) * F.col("_n")).cast("long").alias("sum_tenths"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.percentile(v, F.array(F.lit(0.5), F.lit(0.9)), F.col("_n")).alias("_q"),
    )
    return agg.select(
        *keys,
        "accident_count",
        F.coalesce(F.col("m"), F.lit(0)).alias("m"),
        "sum_tenths",
        "min_value",
        "max_value",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
    )


def duration_summary(rows: DataFrame, keys: list[str], with_extremes: bool = True) -> DataFrame:
    """Rounded statistics: mean half up, quantiles half to even, one decimal each."""
    stats = duration_stats(rows, keys)
    cols = [
        *keys,
        "accident_count",
        half_up_mean_tenths("sum_tenths", "m").alias("avg_duration_min"),
    ]
    if with_extremes:
        cols += [F.col("min_value").alias("min_duration_min"), F.col("max_value").alias("max_duration_min")]
    cols += [
        snap_half_even_tenth("q50").alias("median_duration_min"),
        snap_half_even_tenth("q90").alias("p90_duration_min"),
    ]
    return stats.select(*cols)


def approx_quantiles(rows: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5 and 0.9 quantiles with Spark's mergeable sketch.

    The rank error is at most ``1 / accuracy`` of the group's size, and each
    answer is a value of the group. State per group is bounded by ``accuracy``,
    whatever the number or spread of values.
    """
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accident_count"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        "accident_count",
        F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_p90"),
    )


# Values are told apart this many bits at a time when ranks are looked for.
RANK_BITS = 14


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """keys, ``n`` and an exact, linearly interpolated quantile q0, q1, ... of the whole numbers ``value``.

    Made for values that hardly repeat, where counting each one doesn't help.
    Every rank needed is found by its leading bits: values are counted by their
    first bits, the running count tells which of these hold the rank, and only
    values that start with them are counted by further bits. So a group's state
    never exceeds 2^14 counts for each rank, however many values it has. The
    rows are read once for each 14 bits of their spread, so they should be
    stored. Null values don't count; null keys are groups.
    """
    group = F.struct(*keys).alias("_group")
    values = rows.where(F.col(value).isNotNull()).select(group, F.col(value).cast("long").alias("_v"))
    low, high = values.agg(F.min("_v"), F.max("_v")).first()
    values = values.select("_group", (F.col("_v") - F.lit(low or 0)).alias("_v"))
    groups = values.groupBy("_group").agg(F.count("*").alias("n"))
    places = F.array(*[F.lit(float(q)) * (F.col("n") - 1) for q in quantiles])
    ranks = F.array_distinct(F.concat(F.transform(places, lambda p: F.floor(p)), F.transform(places, lambda p: F.ceil(p))))
    # The group, a rank in it, the bits known so far, and how many values lie below them.
    wanted = groups.select("_group", F.explode(ranks).alias("_rank"), F.lit(0).cast("long").alias("_bits"), F.lit(0).cast("long").alias("_below"))
    shift = int((high or 0) - (low or 0)).bit_length()
    while shift > 0:
        known, shift = shift, max(0, shift - RANK_BITS)
        started = values.withColumn("_bits", F.shiftright("_v", known) if known < 63 else F.lit(0).cast("long"))
        started = started.join(wanted.select("_group", "_bits").distinct(), ["_group", "_bits"], "left_semi")
        counts = started.groupBy("_group", "_bits", F.shiftright("_v", shift).alias("_next")).agg(F.count("*").alias("_count"))
        running = F.sum("_count").over(Window.partitionBy("_group", "_bits").orderBy("_next"))
        counts = counts.withColumn("_to", running)
        place = F.col("_rank") - F.col("_below")
        wanted = (
            wanted.join(counts, ["_group", "_bits"])
            .where((place < F.col("_to")) & (place >= F.col("_to") - F.col("_count")))
            .select("_group", "_rank", F.col("_next").alias("_bits"), (F.col("_below") + F.col("_to") - F.col("_count")).alias("_below"))
        )
        # At most two rows for each group and quantile.
        path = scratch_path(rows.sparkSession, "ranks")
        wanted.write.parquet(path)
        wanted = rows.sparkSession.read.parquet(path)
    found = wanted.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_rank", F.col("_bits") + F.lit(low or 0)))).alias("_at"))

    def interpolated(q: float):
        place = F.lit(float(q)) * (F.col("n") - 1)
        below, above = F.col("_at")[F.floor(place)], F.col("_at")[F.ceil(place)]
        return below + (above - below) * (place - F.floor(place))

    return groups.join(found, "_group").select("_group.*", "n", *[interpolated(q).alias(f"q{i}") for i, q in enumerate(quantiles)])
