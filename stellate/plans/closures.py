"""Road closures that are open at the same time, per city and day.

Each accident closes a road for a while. The number of open closures is a
running sum over their starts (+1) and ends (-1). Events are first added up per
city and moment, then summed within each day; what is still open at midnight is
carried over from day to day. So no window holds more than the distinct moments
of one city's day, or one city's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.calendar import calendar_day
from stellate.functions.numeric import tenths
from stellate.operators.dedup import current_reports
from stellate.sources.tables import read_reports

PEAK_OPEN_CLOSURES_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT accident_id, city, accident_datetime AS opened,
           accident_datetime + to_seconds(6 * CAST(round(duration_minutes * 10) AS BIGINT)) AS closed,
           duration_minutes, ROW_NUMBER() OVER (PARTITION BY accident_id ORDER BY ingested_at DESC, source_seq DESC) AS rn
    FROM accident_reports)
  WHERE rn = 1 AND closed > opened),
days AS (
  SELECT city, opened, closed, CAST(unnest(generate_series(date_trunc('day', opened),
         date_trunc('day', closed - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS TIMESTAMP) AS day
  FROM current),
moments AS (SELECT DISTINCT city, day, greatest(opened, day) AS moment FROM days),
open AS (
  SELECT m.city, m.day, m.moment, COUNT(*) AS n
  FROM moments m JOIN days d ON m.city IS NOT DISTINCT FROM d.city AND m.day = d.day
  WHERE d.opened <= m.moment AND d.closed > m.moment
  GROUP BY ALL),
peaks AS (SELECT city, day, MAX(n) AS peak_open, arg_min(moment, (-n, moment)) AS peak_at FROM open GROUP BY ALL)
SELECT p.city, CAST(p.day AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS closures, CAST(p.peak_open AS BIGINT) AS peak_open, p.peak_at
FROM peaks p JOIN days d ON p.city IS NOT DISTINCT FROM d.city AND p.day = d.day
GROUP BY ALL
"""


def closures_of(reports: DataFrame) -> DataFrame:
    """city, opened and closed (exclusive) of every accident's current report that closes a road."""
    minutes = tenths("duration_minutes")
    current = current_reports(
        reports.select("accident_id", "city", "accident_datetime", "duration_minutes", "ingested_at", "source_seq")
    )
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (minutes * 6).cast("decimal(18,6)"))
    return current.where(minutes > 0).select(
        "city", F.col("accident_datetime").alias("opened"), (F.col("accident_datetime") + length).alias("closed")
    )


def peak_open(closures: DataFrame, place: str = "city") -> DataFrame:
    """Per ``place`` and day with an open closure: closures, peak_open and peak_at, the first moment of the peak.

    ``closures`` has opened (inclusive) and closed (exclusive). A closure that
    starts as another ends doesn't overlap it. Null places are a group.
    """
    event = lambda moment, change: F.struct(F.col(moment).alias("moment"), F.lit(change).alias("change"))
    events = closures.select(place, F.explode(F.array(event("opened", 1), event("closed", -1))).alias("event"))
    moments = events.groupBy(place, "event.moment").agg(
        F.sum("event.change").alias("change"), F.count(F.when(F.col("event.change") > 0, 1)).alias("opened")
    )
    day, midnight = calendar_day("moment"), F.col("moment") == F.col("day").cast("timestamp_ntz")
    within = Window.partitionBy(place, "day").orderBy("moment")
    days = (
        moments.withColumn("day", day)
        .withColumn("open", F.sum("change").over(within))
        .groupBy(place, "day")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.coalesce(F.sum(F.when(midnight, F.col("change"))), F.lit(0)).alias("midnight_change"),
            F.coalesce(F.sum(F.when(midnight, F.col("opened") - F.col("change"))), F.lit(0)).alias("midnight_closed"),
            F.max("open").alias("most"),
            F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("most_at"),
        )
    )
    by_day = Window.partitionBy(place).orderBy("day")
    carried = F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumn("carried", carried).withColumn("next_day", F.lead("day").over(by_day))

    start = F.col("day").cast("timestamp_ntz")
    at_midnight = F.col("carried") + F.col("midnight_change")
    most = F.col("carried") + F.col("most")
    busy = days.select(
        place,
        "day",
        (F.col("carried") - F.col("midnight_closed") + F.col("opened")).alias("closures"),
        F.greatest(at_midnight, most).alias("peak_open"),
        F.when(at_midnight >= most, start).otherwise(F.col("most_at")).alias("peak_at"),
    ).where("closures > 0")
    # Days without a start or an end, on which earlier closures stay open.
    still_open = F.col("carried") + F.col("change")
    quiet = (
        days.where((still_open > 0) & (F.datediff("next_day", "day") > 1))
        .select(place, still_open.alias("closures"), F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
        .select(place, "day", "closures", F.col("closures").alias("peak_open"), start.alias("peak_at"))
    )
    return busy.unionByName(quiet)


def peak_open_closures(spark: SparkSession, folder: str) -> DataFrame:
    """The most closures that each city has open at one moment of each day, by current reports."""
    return peak_open(closures_of(read_reports(spark, folder)))
