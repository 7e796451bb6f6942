"""Jobs over the delivered report feed: keys, deduplication, corrections,
lateness and profiling.

The feed repeats itself in three ways. A redelivery repeats a row exactly,
``source_seq`` included. A resend or a correction of an accident is a new
delivery with its own ``source_seq``. Jobs state which of these they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.calendar import day_name, hour_key, is_weekend, night_by_hour
from stellate.functions.numeric import half_up_pct, ratio, snap_half_even_tenth
from stellate.functions.text import city_key
from stellate.operators.dedup import current_reports, deliveries, first_reports
from stellate.operators.keys import number_by_first_seen
from stellate.operators.quantiles import duration_stats, duration_summary
from stellate.operators.star import (
    MAX_BROADCAST_ROWS,
    attach_key,
    build_dim_accident_type,
    build_dim_location,
    build_dim_time,
    checked_broadcast,
    count_bounded,
)
from stellate.schema import RAW_COLUMNS
from stellate.session import scratch_path
from stellate.sources.tables import read_reports

# A delivery is late when it arrives more than this many hours after the accident.
LATE_AFTER_HOURS = 24


# --------------------------------------------------------------------------
# Dimensions and keys from the feed
# --------------------------------------------------------------------------

DIM_TIME_FROM_REPORTS_SQL = """
WITH h AS (
  SELECT accident_datetime, is_night,
         CAST(year(accident_datetime) * 1000000 + month(accident_datetime) * 10000
              + day(accident_datetime) * 100 + hour(accident_datetime) AS BIGINT) AS time_id,
         ROW_NUMBER() OVER (PARTITION BY CAST(year(accident_datetime) * 1000000 + month(accident_datetime) * 10000
              + day(accident_datetime) * 100 + hour(accident_datetime) AS BIGINT) ORDER BY source_seq) AS rn
  FROM accident_reports)
SELECT time_id, accident_datetime AS full_datetime,
       CAST(year(accident_datetime) AS INTEGER) AS year, CAST(month(accident_datetime) AS INTEGER) AS month,
       CAST(day(accident_datetime) AS INTEGER) AS day, CAST(hour(accident_datetime) AS INTEGER) AS hour,
       dayname(accident_datetime) AS day_of_week, is_night,
       CASE WHEN isodow(accident_datetime) > 5 THEN 1 ELSE 0 END AS is_weekend
FROM h WHERE rn = 1
"""


def dim_time_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observed hour; the hour's first report gives its timestamp and night flag."""
    return build_dim_time(read_reports(spark, folder))


def _pair_dimension_sql(key: str, a: str, b: str) -> str:
    return f"""
WITH m AS (SELECT {a}, {b}, MIN(source_seq) AS first_seq FROM accident_reports GROUP BY {a}, {b})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_seq) AS BIGINT) AS {key}, {a}, {b} FROM m
"""


DIM_LOCATION_FROM_REPORTS_SQL = _pair_dimension_sql("location_id", "city", "road_type")
DIM_ACCIDENT_TYPE_FROM_REPORTS_SQL = _pair_dimension_sql("accident_type_id", "severity", "weather")


def dim_location_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (city, road_type) pairs numbered densely by first appearance."""
    return build_dim_location(read_reports(spark, folder))


def dim_accident_type_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (severity, weather) pairs numbered densely by first appearance."""
    return build_dim_accident_type(read_reports(spark, folder))


ACCIDENT_SURROGATE_KEYS_SQL = """
WITH m AS (SELECT accident_id, MIN(source_seq) AS first_seq FROM accident_reports GROUP BY accident_id)
SELECT accident_id, CAST(ROW_NUMBER() OVER (ORDER BY first_seq) AS BIGINT) AS accident_key, first_seq FROM m
"""


def accident_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct accident id numbered 1..n by its first feed position.

    Millions of members are numbered without a single-task window: see
    :func:`stellate.operators.keys.number_by_first_seen`.
    """
    members = read_reports(spark, folder).groupBy("accident_id").agg(F.min("source_seq").alias("first_seq"))
    return number_by_first_seen(members, "first_seq", "accident_key", tie_cols=["accident_id"]).select(
        "accident_id", "accident_key", "first_seq"
    )


def _materialized_dimension(spark: SparkSession, dim: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a derived dimension to the work folder and read it back with its row count.

    The stored copy has a known size, so the join that uses it can broadcast
    it safely, and the feed is not aggregated a second time.
    """
    path = scratch_path(spark, name)
    dim.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, stored.count()


def _report_keys(spark: SparkSession, folder: str, attrs: list[str], key: str, builder) -> DataFrame:
    reports = read_reports(spark, folder)
    dim, n = _materialized_dimension(spark, builder(reports), key)
    rows = deliveries(reports, ["accident_id", *attrs])
    return attach_key(rows, dim, attrs, key, n).select("source_seq", "accident_id", *attrs, key)


REPORT_LOCATION_KEYS_SQL = f"""
WITH d AS ({DIM_LOCATION_FROM_REPORTS_SQL}),
r AS (SELECT DISTINCT source_seq, accident_id, city, road_type FROM accident_reports)
SELECT r.source_seq, r.accident_id, r.city, r.road_type, d.location_id
FROM r JOIN d ON r.city IS NOT DISTINCT FROM d.city AND r.road_type IS NOT DISTINCT FROM d.road_type
"""

REPORT_TYPE_KEYS_SQL = f"""
WITH d AS ({DIM_ACCIDENT_TYPE_FROM_REPORTS_SQL}),
r AS (SELECT DISTINCT source_seq, accident_id, severity, weather FROM accident_reports)
SELECT r.source_seq, r.accident_id, r.severity, r.weather, d.accident_type_id
FROM r JOIN d ON r.severity IS NOT DISTINCT FROM d.severity AND r.weather IS NOT DISTINCT FROM d.weather
"""


def report_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery with the location key of its (city, road_type), nulls matching null members."""
    return _report_keys(spark, folder, ["city", "road_type"], "location_id", build_dim_location)


def report_type_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery with the accident-type key of its (severity, weather)."""
    return _report_keys(spark, folder, ["severity", "weather"], "accident_type_id", build_dim_accident_type)


REPORT_CALENDAR_PARTS_SQL = """
SELECT DISTINCT source_seq,
       CAST(year(accident_datetime) * 1000000 + month(accident_datetime) * 10000
            + day(accident_datetime) * 100 + hour(accident_datetime) AS BIGINT) AS time_id,
       CAST(year(accident_datetime) AS INTEGER) AS year, CAST(month(accident_datetime) AS INTEGER) AS month,
       CAST(day(accident_datetime) AS INTEGER) AS day, CAST(hour(accident_datetime) AS INTEGER) AS hour,
       dayname(accident_datetime) AS day_of_week,
       CASE WHEN isodow(accident_datetime) > 5 THEN 1 ELSE 0 END AS is_weekend
FROM accident_reports
"""


def report_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour key, date parts, weekday name and weekend flag of every delivery."""
    rows = deliveries(read_reports(spark, folder), ["accident_datetime"])
    ts = F.col("accident_datetime")
    return rows.select(
        "source_seq",
        hour_key(ts).alias("time_id"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        day_name(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
    )


STAR_TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_time' AS table_name, CAST(COUNT(DISTINCT strftime(accident_datetime, '%Y%m%d%H')) AS BIGINT) AS row_count
FROM accident_reports
UNION ALL SELECT 'dim_location', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT city, road_type FROM accident_reports)
UNION ALL SELECT 'dim_accident_type', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT severity, weather FROM accident_reports)
UNION ALL SELECT 'fact_accident', CAST(COUNT(*) AS BIGINT) FROM accident_reports
"""


def star_table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four star tables the feed would build, in one pass."""
    reports = read_reports(spark, folder)
    counts = reports.agg(
        F.count_distinct(hour_key("accident_datetime")).alias("dim_time"),
        F.count_distinct(F.struct("city", "road_type")).alias("dim_location"),
        F.count_distinct(F.struct("severity", "weather")).alias("dim_accident_type"),
        F.count(F.lit(1)).alias("fact_accident"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("table_name"), F.col(n).cast("long").alias("row_count"))
                    for n in ("dim_time", "dim_location", "dim_accident_type", "fact_accident")
                ]
            )
        ).alias("t")
    ).select("t.table_name", "t.row_count")


# --------------------------------------------------------------------------
# First, current and corrected reports
# --------------------------------------------------------------------------

FIRST_REPORT_PER_ACCIDENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY accident_id ORDER BY source_seq) AS rn FROM accident_reports)
WHERE rn = 1
"""


def first_report_per_accident(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivered report of each accident, as delivered."""
    return first_reports(read_reports(spark, folder))


CURRENT_SEVERITY_COUNTS_SQL = """
WITH a AS (
  SELECT accident_id, arg_min_null(severity, source_seq) AS first_sev,
         arg_max_null(severity, (ingested_at, source_seq)) AS cur_sev
  FROM accident_reports GROUP BY accident_id),
u AS (SELECT first_sev AS severity, 1 AS f, 0 AS c FROM a UNION ALL SELECT cur_sev, 0, 1 FROM a)
SELECT severity, CAST(SUM(f) AS BIGINT) AS first_count, CAST(SUM(c) AS BIGINT) AS current_count
FROM u GROUP BY severity
"""


def _first_and_current(reports: DataFrame, value: str) -> DataFrame:
    """Per accident, ``value`` of its first delivery and of its current one.

    One aggregate per accident_id serves both choices.
    """
    latest = F.struct("ingested_at", "source_seq")
    return reports.groupBy("accident_id").agg(
        F.min_by(value, "source_seq").alias("_first"),
        F.max_by(value, latest).alias("_current"),
    )


def current_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per severity after applying corrections, next to the count before them."""
    per_accident = _first_and_current(read_reports(spark, folder), "severity")
    sides = F.array(
        F.struct(F.col("_first").alias("severity"), F.lit(1).alias("f"), F.lit(0).alias("c")),
        F.struct(F.col("_current").alias("severity"), F.lit(0).alias("f"), F.lit(1).alias("c")),
    )
    return per_accident.select(F.inline(sides)).groupBy("severity").agg(
        F.sum("f").cast("long").alias("first_count"), F.sum("c").cast("long").alias("current_count")
    )


CORRECTION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (narrative) FROM accident_reports),
v AS (
  SELECT accident_id, COUNT(*) AS delivery_count,
         COUNT(DISTINCT (accident_id, accident_datetime, city, road_type, weather, severity,
                         duration_minutes, is_night, vehicles_involved)) AS version_count,
         arg_min_null(severity, source_seq) AS first_severity,
         arg_max_null(severity, (ingested_at, source_seq)) AS last_severity
  FROM d GROUP BY accident_id)
SELECT accident_id, CAST(delivery_count AS BIGINT) AS delivery_count, CAST(version_count AS BIGINT) AS version_count,
       first_severity, last_severity
FROM v WHERE version_count >= 2
"""


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents whose report changed after first delivery, with first and last severity.

    Deliveries are first reduced to one row per distinct version of the raw
    record; the per-accident step then sees a handful of rows per accident.
    """
    rows = deliveries(read_reports(spark, folder), [*RAW_COLUMNS, "ingested_at"])
    versions = rows.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min("source_seq").alias("_first_seq"),
        F.max(F.struct("ingested_at", "source_seq")).alias("_last"),
    )
    per_accident = versions.groupBy("accident_id").agg(
        F.sum("_deliveries").cast("long").alias("delivery_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min_by("severity", "_first_seq").alias("first_severity"),
        F.max_by("severity", "_last").alias("last_severity"),
    )
    return per_accident.where(F.col("version_count") >= 2)


EXACT_REDELIVERIES_SQL = """
SELECT source_seq, MIN(accident_id) AS accident_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM accident_reports GROUP BY source_seq HAVING COUNT(*) > 1
"""


def exact_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Feed positions delivered more than once, with the number of copies."""
    reports = read_reports(spark, folder)
    # Copies agree in every column, so grouping by the pair is grouping by source_seq.
    return (
        reports.groupBy("source_seq", "accident_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


NIGHT_FLAG_MISMATCH_SQL = """
SELECT DISTINCT source_seq, accident_id, accident_datetime, is_night,
       CASE WHEN hour(accident_datetime) BETWEEN 6 AND 21 THEN 0 ELSE 1 END AS expected_is_night
FROM accident_reports
WHERE is_night IS DISTINCT FROM (CASE WHEN hour(accident_datetime) BETWEEN 6 AND 21 THEN 0 ELSE 1 END)
"""


def night_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose night flag disagrees with the night rule for their hour."""
    rows = deliveries(read_reports(spark, folder), ["accident_id", "accident_datetime", "is_night"])
    expected = night_by_hour(F.hour("accident_datetime"))
    return rows.select(
        "source_seq", "accident_id", "accident_datetime", "is_night", expected.alias("expected_is_night")
    ).where(~F.col("is_night").eqNullSafe(F.col("expected_is_night")))


LATE_REPORTS_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT source_seq, accident_datetime, ingested_at FROM accident_reports)
SELECT CAST(year(accident_datetime) AS INTEGER) AS year, CAST(month(accident_datetime) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS report_count,
       CAST(COUNT(*) FILTER (WHERE ingested_at - accident_datetime > INTERVAL 24 HOURS) AS BIGINT) AS late_count,
       100 * CAST(COUNT(*) FILTER (WHERE ingested_at - accident_datetime > INTERVAL 24 HOURS) AS DOUBLE) / COUNT(*) AS late_pct
FROM d GROUP BY 1, 2
"""


def is_late(arrived: str = "ingested_at", happened: str = "accident_datetime"):
    """Arrived more than 24 hours after the accident."""
    return F.col(arrived) > F.col(happened) + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))


def late_reports_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries arriving more than a day after the accident, per accident month."""
    rows = deliveries(read_reports(spark, folder), ["accident_datetime", "ingested_at"])
    agg = rows.groupBy(
        F.year("accident_datetime").alias("year"), F.month("accident_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count(F.when(is_late(), F.lit(1))).alias("late_count"),
    )
    return agg.withColumn("late_pct", ratio("late_count", "report_count", 100.0))


# --------------------------------------------------------------------------
# Feed profile and spelling review
# --------------------------------------------------------------------------

REPORT_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count "
    f"FROM accident_reports"
    for c in RAW_COLUMNS
)


def report_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of each raw column, in one pass."""
    reports = read_reports(spark, folder)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(c).alias(f"{c}__distinct"))
    profile = reports.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"{c}__nulls").alias("null_count"),
            F.col(f"{c}__distinct").alias("distinct_count"),
        )
        for c in RAW_COLUMNS
    ]
    return profile.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT city, COUNT(*) AS report_count FROM (SELECT DISTINCT source_seq, city FROM accident_reports)
  WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT city, lower(trim(nfc_normalize(city))) AS city_key, report_count FROM s)
SELECT city, city_key, CAST(report_count AS BIGINT) AS report_count
FROM k WHERE city_key IN (SELECT city_key FROM k GROUP BY city_key HAVING COUNT(*) >= 2)
"""


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Exact city spellings that share a normalised key with another spelling.

    Deliveries are reduced to one count per exact spelling first, so the
    Unicode normalisation runs once per spelling, not once per row.
    """
    rows = deliveries(read_reports(spark, folder), ["city"]).where(F.col("city").isNotNull())
    spellings = rows.groupBy("city").agg(F.count(F.lit(1)).alias("report_count"))
    keyed = spellings.withColumn("city_key", city_key("city"))
    # One row per spelling: the window over spellings sharing a key is small.
    variants = F.count(F.lit(1)).over(Window.partitionBy("city_key"))
    return keyed.withColumn("_variants", variants).where(F.col("_variants") >= 2).select(
        "city", "city_key", "report_count"
    )


APPROX_DISTINCT_RELATIVE_ERROR = 0.01


def approx_distinct_accidents_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct accidents per city and accident month.

    HyperLogLog++ sketches with 1% relative standard deviation are merged
    across tasks, so state per group stays a few kilobytes however many
    accidents it holds.
    """
    reports = read_reports(spark, folder)
    ts = F.col("accident_datetime")
    return reports.groupBy("city", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.approx_count_distinct("accident_id", APPROX_DISTINCT_RELATIVE_ERROR).cast("long").alias("approx_accidents"),
    )


# --------------------------------------------------------------------------
# End to end from the feed
# --------------------------------------------------------------------------

NIGHT_SHARE_FROM_REPORTS_SQL = """
WITH h AS (
  SELECT time_id, is_night FROM (
    SELECT strftime(accident_datetime, '%Y%m%d%H') AS time_id, is_night,
           ROW_NUMBER() OVER (PARTITION BY strftime(accident_datetime, '%Y%m%d%H') ORDER BY source_seq) AS rn
    FROM accident_reports) WHERE rn = 1),
r AS (SELECT city, h.is_night FROM accident_reports a JOIN h ON strftime(a.accident_datetime, '%Y%m%d%H') = h.time_id)
SELECT city, CAST(COUNT(*) AS BIGINT) AS total_accidents, CAST(SUM(is_night) AS BIGINT) AS night_accidents,
       CAST((20000 * SUM(is_night) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS night_accident_pct
FROM r GROUP BY city
ORDER BY night_accident_pct DESC, city NULLS LAST
"""


def night_share_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Night share per city straight from the feed, with night taken from each hour's first report.

    Both sides are reduced before they meet: the reports to counts per
    (hour, city) and the hours to their first report's night flag. The join
    then matches two tables bounded by hours x cities, not the feed.
    """
    reports = read_reports(spark, folder)
    keyed = reports.select(hour_key("accident_datetime").alias("time_id"), "city", "is_night", "source_seq")
    per_hour_city = keyed.groupBy("time_id", "city").agg(F.count(F.lit(1)).alias("_n"))
    hour_night = keyed.groupBy("time_id").agg(F.min_by("is_night", "source_seq").alias("_night"))
    joined = per_hour_city.join(hour_night, "time_id")
    agg = joined.groupBy("city").agg(
        F.sum("_n").cast("long").alias("total_accidents"),
        F.sum(F.col("_n") * F.col("_night")).cast("long").alias("night_accidents"),
    )
    return agg.withColumn("night_accident_pct", half_up_pct("night_accidents", "total_accidents")).orderBy(
        F.col("night_accident_pct").desc(), F.col("city").asc_nulls_last()
    )


DURATION_REPORT_FROM_REPORTS_SQL = """
WITH r AS (SELECT severity, duration_minutes AS d FROM accident_reports WHERE severity IS NOT NULL)
SELECT severity, CAST(COUNT(*) AS BIGINT) AS accident_count,
       CASE WHEN COUNT(d) > 0 THEN
         CAST((2 * SUM(CAST(round(d * 10) AS BIGINT)) + COUNT(d)) // (2 * COUNT(d)) AS DOUBLE) / 10
       END AS avg_duration_min,
       MIN(d) AS min_duration_min, MAX(d) AS max_duration_min,
       round_even(round(quantile_cont(d, 0.5) * 100) / 10, 0) / 10 AS median_duration_min,
       round_even(round(quantile_cont(d, 0.9) * 100) / 10, 0) / 10 AS p90_duration_min
FROM r GROUP BY severity
ORDER BY avg_duration_min DESC NULLS LAST, severity
"""


def duration_report_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per severity over every delivered row."""
    rows = read_reports(spark, folder).where(F.col("severity").isNotNull())
    return duration_summary(rows, ["severity"]).orderBy(
        F.col("avg_duration_min").desc_nulls_last(), F.col("severity")
    )


DURATION_OUTLIERS_SQL = """
WITH c AS (
  SELECT accident_id, accident_datetime, city, severity, duration_minutes
  FROM accident_reports
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY ingested_at DESC, source_seq DESC) = 1
),
p AS (
  SELECT severity, round_even(round(quantile_cont(duration_minutes, 0.9) * 100) / 10, 0) / 10 AS p90_duration_min
  FROM c
  WHERE severity IS NOT NULL
  GROUP BY severity
)
SELECT c.accident_id, c.accident_datetime, c.city, c.severity, c.duration_minutes, p.p90_duration_min,
       c.duration_minutes / NULLIF(p.p90_duration_min, 0) AS times_p90
FROM c JOIN p ON c.severity = p.severity
WHERE c.duration_minutes > 2 * p.p90_duration_min
ORDER BY times_p90 DESC NULLS FIRST, c.accident_id
"""


def duration_outliers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Accidents whose current report gives a closure longer than ``factor``
    times the 90th percentile of its severity, longest relative to it first.

    The percentile is exact over the current reports and rounded half to even
    at one decimal, as in the duration reports. The current reports are
    chosen once and stored under the work folder, so the percentile pass and
    the filter pass read a stored table instead of repeating the per-accident
    shuffle. The per-severity table is broadcast only after its size is
    counted; a larger one is joined by a shuffle.
    """
    cols = ["accident_id", "accident_datetime", "city", "severity", "duration_minutes"]
    reports = read_reports(spark, folder).select(*cols, "ingested_at", "source_seq")
    path = scratch_path(spark, "current_durations")
    current_reports(reports).select(*cols).write.parquet(path)
    current = spark.read.parquet(path)

    stats = duration_stats(current.where(F.col("severity").isNotNull()), ["severity"])
    p90 = stats.select("severity", snap_half_even_tenth("q90").alias("p90_duration_min"))
    p90_path = scratch_path(spark, "severity_p90")
    p90.write.parquet(p90_path)
    p90 = spark.read.parquet(p90_path)
    rows = count_bounded({"p90": p90}, MAX_BROADCAST_ROWS)["p90"]

    return (
        current.join(checked_broadcast(p90, rows), "severity")
        .where(F.col("duration_minutes") > factor * F.col("p90_duration_min"))
        .select(
            *cols,
            "p90_duration_min",
            ratio("duration_minutes", "p90_duration_min").alias("times_p90"),
        )
        .orderBy(F.col("times_p90").desc_nulls_first(), "accident_id")
    )
