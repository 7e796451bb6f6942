"""How long reports take to arrive, and how many are still to come."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.quantiles import exact_quantiles
from stellate.session import scratch_path
from stellate.sources.tables import read_reports

_MICROS = 60_000_000.0

REPORT_DELAY_PERCENTILES_SQL = """
WITH firsts AS (
  SELECT city, epoch_us(ingested_at) - epoch_us(accident_datetime) AS delay FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY accident_id ORDER BY source_seq) AS rn FROM accident_reports)
  WHERE rn = 1),
every AS (SELECT city, 0 AS all_cities, delay FROM firsts UNION ALL SELECT NULL, 1, delay FROM firsts)
SELECT city, CAST(all_cities AS INTEGER) AS all_cities, CAST(COUNT(*) AS BIGINT) AS accident_count,
       quantile_cont(CAST(delay AS DOUBLE), 0.5) / 60000000 AS delay_p50_min,
       quantile_cont(CAST(delay AS DOUBLE), 0.9) / 60000000 AS delay_p90_min,
       quantile_cont(CAST(delay AS DOUBLE), 0.99) / 60000000 AS delay_p99_min
FROM every GROUP BY city, all_cities
"""


def _first_deliveries(reports: DataFrame) -> DataFrame:
    """city, accident_datetime and ingested_at of each accident's first delivery, by source_seq."""
    first = F.min_by(F.struct("city", "accident_datetime", "ingested_at"), "source_seq")
    return reports.groupBy("accident_id").agg(first.alias("first")).select("first.*")


def report_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of the time to the first report, per city and over all cities."""
    seconds = (F.col("ingested_at") - F.col("accident_datetime")).cast("interval second").cast("decimal(18,6)")
    delays = _first_deliveries(read_reports(spark, folder)).select("city", (seconds * 1_000_000).cast("long").alias("delay"))
    path = scratch_path(spark, "report_delays")
    delays.write.parquet(path)
    delays = spark.read.parquet(path)
    both = delays.withColumn("all_cities", F.lit(0)).unionByName(
        delays.select(F.lit(None).cast("string").alias("city"), "delay", F.lit(1).alias("all_cities"))
    )
    found = exact_quantiles(both, ["city", "all_cities"], "delay", [0.5, 0.9, 0.99])
    minutes = [(F.col(f"q{i}") / _MICROS).alias(f"delay_p{p}_min") for i, p in enumerate((50, 90, 99))]
    return found.select("city", "all_cities", F.col("n").alias("accident_count"), *minutes)


def estimate_late_reports(counts: dict[tuple[int, int], int]) -> list[tuple[int, int, int, float, int]]:
    """(as of, month, reported, estimated, final) from accidents by (month, delay in months).

    Months are numbered without gaps. As of a month, the accidents known so far
    of an earlier one grow as those of still earlier months did at the same age:
    growth from age j - 1 to j is taken over all months at least j months old.
    """
    if not counts:
        return []
    arrivals = [month + delay for month, delay in counts]
    first, last = min(arrivals), max(arrivals)
    oldest, ages = min(month for month, _ in counts), range(last - min(month for month, _ in counts) + 1)
    known = {m: list(accumulate(counts.get((m, age), 0) for age in ages)) for m in range(oldest, last + 1)}
    # Accidents up to a month, by the age at which they were known.
    upto = {oldest - 1: [0] * len(ages)}
    for m in range(oldest, last + 1):
        upto[m] = [a + b for a, b in zip(upto[m - 1], known[m])]
    rows = []
    for as_of in range(first, last + 1):
        growth, factors = 1.0, {}
        for age in range(as_of - oldest, -1, -1):
            factors[age] = growth
            if age:
                now, before = upto[as_of - age][age], upto[as_of - age][age - 1]
                growth *= now / before if before else 1.0
        for month in range(oldest, as_of + 1):
            reported = known[month][as_of - month]
            if reported:
                rows.append((as_of, month, reported, reported * factors[as_of - month], known[month][-1]))
    return rows


def late_report_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """For every month of arrival, how many accidents of each month were known, expected, and came in the end."""
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    happened, arrived = month("accident_datetime"), month("ingested_at")
    firsts = _first_deliveries(read_reports(spark, folder))
    # One row for each month and delay in months.
    counted = firsts.groupBy(happened.alias("month"), (arrived - happened).alias("delay")).count().collect()
    counts = Counter({(r["month"], r["delay"]): r["count"] for r in counted})
    day = lambda m: datetime.date(m // 12, m % 12 + 1, 1)
    rows = [(day(v), day(m), *rest) for v, m, *rest in estimate_late_reports(counts)]
    return spark.createDataFrame(
        rows, "as_of_month date, accident_month date, reported_count bigint, estimated_count double, final_count bigint"
    )
