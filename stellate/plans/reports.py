"""Named reports over the stored star schema.

Each report joins only the dimensions it is defined over, aggregates with a
map-side partial step, and orders the small result. "Star rows" are fact rows
inner-joined to the named dimensions; "flat rows" are fact rows that survive
joins to all three. Repeated fact rows all count.

Beside each report is its statement in standard SQL over the same four tables,
used to test the report against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.calendar import period_label
from stellate.functions.numeric import floor_div, half_up_pct, ratio, tenths
from stellate.functions.text import display_avg, display_pct
from stellate.operators.quantiles import approx_quantiles, duration_summary
from stellate.operators.star import Star, flatten
from stellate.session import scratch_path
from stellate.sources.csv_export import default_output, write_csv

_STAR_JOIN = """
FROM fact_accident f
JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_location l ON f.location_id = l.location_id
"""

_FLAT_JOIN = """
FROM fact_accident f
JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
"""

_TYPE_JOIN = """
FROM fact_accident f
JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
"""


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a small aggregate to the work folder and read it back.

    A report that is written in several forms, and returned, then aggregates
    the fact table once instead of once per use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _night_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_accidents"),
            F.sum("is_night").cast("long").alias("night_accidents"),
        )
        .withColumn("night_accident_pct", half_up_pct("night_accidents", "total_accidents"))
    )


# --------------------------------------------------------------------------
# Night share
# --------------------------------------------------------------------------

NIGHT_SHARE_BY_CITY_SQL = f"""
SELECT l.city,
       CAST(COUNT(*) AS BIGINT) AS total_accidents,
       CAST(SUM(t.is_night) AS BIGINT) AS night_accidents,
       CAST((20000 * SUM(t.is_night) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS night_accident_pct
{_STAR_JOIN}
GROUP BY l.city
ORDER BY night_accident_pct DESC, l.city ASC NULLS LAST
"""


def night_share_by_city(star: Star) -> DataFrame:
    """Per city: star rows, night rows and the night share rounded half up to 0.01 %."""
    return _night_counts(star.rows("time", "location"), ["city"]).orderBy(
        F.col("night_accident_pct").desc(), F.col("city").asc_nulls_last()
    )


OVERALL_NIGHT_SHARE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_accidents,
       CAST(SUM(t.is_night) AS BIGINT) AS night_accidents,
       CASE WHEN COUNT(*) > 0 THEN 100 * CAST(SUM(t.is_night) AS DOUBLE) / COUNT(*) END AS night_accident_pct
{_STAR_JOIN}
"""


def overall_night_share(star: Star) -> DataFrame:
    """One row: a ratio of summed counts, not a mean of the city shares."""
    return (
        star.rows("time", "location")
        .agg(
            F.count(F.lit(1)).alias("total_accidents"),
            F.sum("is_night").cast("long").alias("night_accidents"),
        )
        .withColumn("night_accident_pct", ratio("night_accidents", "total_accidents", 100.0))
    )


def overall_from_groups(groups: DataFrame) -> DataFrame:
    """The overall share from per-group counts that cover every star row once.

    Summing the groups' counts gives the same ratio of sums as
    :func:`overall_night_share` without reading the fact table again.
    """
    return (
        groups.agg(
            F.coalesce(F.sum("total_accidents"), F.lit(0)).cast("long").alias("total_accidents"),
            F.sum("night_accidents").cast("long").alias("night_accidents"),
        )
        .withColumn("night_accident_pct", ratio("night_accidents", "total_accidents", 100.0))
    )


def night_share_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Which cities have the highest share of night accidents.

    Writes the city table as one CSV file with a header under ``output_dir``
    (replacing the previous report), and the overall share beside it. The
    fact table is aggregated once: the city counts are stored, and both files
    and the returned table come from that copy.
    """
    star = Star.read(spark, folder)
    out = output_dir or default_output(spark, "night_accident_pct")
    cities = _stored(_night_counts(star.rows("time", "location"), ["city"]), "night_share_by_city")
    report = cities.orderBy(F.col("night_accident_pct").desc(), F.col("city").asc_nulls_last())
    write_csv(report, f"{out}/night_accident_pct", single_file=True)
    write_csv(overall_from_groups(cities), f"{out}/night_accident_pct_overall", single_file=True)
    return report


def night_pct_overall(spark: SparkSession, folder: str) -> DataFrame:
    return overall_night_share(Star.read(spark, folder))


NIGHT_SHARE_BY_ROAD_SQL = NIGHT_SHARE_BY_CITY_SQL.replace("l.city", "l.road_type")


def night_pct_by_road(spark: SparkSession, folder: str) -> DataFrame:
    """Night share per road type, shaped like the city report."""
    star = Star.read(spark, folder)
    return _night_counts(star.rows("time", "location"), ["road_type"]).orderBy(
        F.col("night_accident_pct").desc(), F.col("road_type").asc_nulls_last()
    )


NIGHT_SHARE_BY_CITY_MONTH_SQL = f"""
SELECT l.city, t.year, t.month,
       CAST(COUNT(*) AS BIGINT) AS total_accidents,
       CAST(SUM(t.is_night) AS BIGINT) AS night_accidents,
       CAST((20000 * SUM(t.is_night) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS night_accident_pct
{_FLAT_JOIN}
GROUP BY l.city, t.year, t.month
"""


def night_share_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Night share per city and calendar month."""
    star = Star.read(spark, folder)
    return _night_counts(star.flat(), ["city", "year", "month"])


# --------------------------------------------------------------------------
# Durations
# --------------------------------------------------------------------------

def _duration_sql(keys: str, source: str, where: str = "", extremes: bool = True) -> str:
    ext = "MIN(d) AS min_duration_min, MAX(d) AS max_duration_min," if extremes else ""
    return f"""
WITH r AS (SELECT {keys}, f.duration_minutes AS d {source} {where})
SELECT {', '.join(k.split('.')[-1] for k in keys.split(', '))},
       CAST(COUNT(*) AS BIGINT) AS accident_count,
       CASE WHEN COUNT(d) > 0 THEN
         CAST((2 * SUM(CAST(round(d * 10) AS BIGINT)) + COUNT(d)) // (2 * COUNT(d)) AS DOUBLE) / 10
       END AS avg_duration_min,
       {ext}
       round_even(round(quantile_cont(d, 0.5) * 100) / 10, 0) / 10 AS median_duration_min,
       round_even(round(quantile_cont(d, 0.9) * 100) / 10, 0) / 10 AS p90_duration_min
FROM r
GROUP BY {', '.join(k.split('.')[-1] for k in keys.split(', '))}
"""


DURATION_BY_SEVERITY_SQL = _duration_sql("a.severity", _TYPE_JOIN, "WHERE a.severity IS NOT NULL") + """
ORDER BY avg_duration_min DESC NULLS LAST, severity
"""


def _by_avg_duration(stats: DataFrame) -> DataFrame:
    return stats.orderBy(F.col("avg_duration_min").desc_nulls_last(), F.col("severity"))


def _severity_durations(star: Star) -> DataFrame:
    rows = star.rows("accident_type").where(F.col("severity").isNotNull())
    return duration_summary(rows, ["severity"])


def duration_by_severity(star: Star) -> DataFrame:
    """Count, mean, min, max, median and p90 of durations per non-null severity."""
    return _by_avg_duration(_severity_durations(star))


def duration_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Road-closure duration statistics per severity, written as one CSV file."""
    star = Star.read(spark, folder)
    out = output_dir or default_output(spark, "duration_stats_by_severity")
    report = _by_avg_duration(_stored(_severity_durations(star), "duration_stats_by_severity"))
    write_csv(report, f"{out}/duration_stats_by_severity", single_file=True)
    return report


DURATION_BY_CITY_SEVERITY_SQL = _duration_sql("l.city, a.severity", _FLAT_JOIN, extremes=False)


def duration_percentiles_by_city_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and p90 duration for every (city, severity) pair."""
    star = Star.read(spark, folder)
    return duration_summary(star.flat(), ["city", "severity"], with_extremes=False)


DURATION_HISTOGRAM_SQL = f"""
SELECT a.severity,
       CAST(10 * (CAST(round(f.duration_minutes * 10) AS BIGINT) // 100) AS DOUBLE) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS accident_count
{_TYPE_JOIN}
WHERE f.duration_minutes IS NOT NULL
GROUP BY 1, 2
"""


def duration_histogram_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Durations in ten-minute buckets per severity; null durations left out."""
    star = Star.read(spark, folder)
    rows = star.rows("accident_type").where(F.col("duration_minutes").isNotNull())
    bucket = (floor_div(tenths("duration_minutes"), F.lit(100)) * 10).cast("double")
    return rows.groupBy("severity", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("accident_count")
    )


SEVERITY_DURATION_RATIO_SQL = f"""
WITH m AS (
  SELECT a.severity,
         CASE WHEN COUNT(f.duration_minutes) > 0 THEN
           CAST(SUM(CAST(round(f.duration_minutes * 10) AS BIGINT)) AS DOUBLE) / (10 * COUNT(f.duration_minutes))
         END AS mean_minutes
  {_TYPE_JOIN}
  WHERE a.severity IS NOT NULL
  GROUP BY a.severity)
SELECT severity, mean_minutes / 60 AS avg_hours,
       mean_minutes / NULLIF((SELECT max(mean_minutes) FROM m WHERE severity = 'Minor'), 0) AS ratio_to_minor
FROM m
"""


def severity_duration_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration per severity in hours and as a multiple of Minor's mean."""
    star = Star.read(spark, folder)
    d = F.col("duration_minutes")
    means = (
        star.rows("accident_type")
        .where(F.col("severity").isNotNull())
        .groupBy("severity")
        .agg(F.sum(tenths(d)).alias("_s"), F.count(d).alias("_m"))
        .withColumn("mean_minutes", ratio("_s", F.col("_m") * 10))
    )
    # One row per severity: a window over the whole (tiny) aggregate spreads
    # Minor's mean to every row without a join.
    minor = F.max(F.when(F.col("severity") == "Minor", F.col("mean_minutes"))).over(Window.partitionBy())
    return means.select(
        "severity",
        (F.col("mean_minutes") / 60).alias("avg_hours"),
        ratio("mean_minutes", minor).alias("ratio_to_minor"),
    )


APPROX_DURATION_QUANTILES_ACCURACY = 10000


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p90 per severity, within 1/10000 of the group's rank."""
    star = Star.read(spark, folder)
    return approx_quantiles(
        star.rows("accident_type"), ["severity"], "duration_minutes", APPROX_DURATION_QUANTILES_ACCURACY
    )


# --------------------------------------------------------------------------
# Chart tables
# --------------------------------------------------------------------------

MONTHLY_TREND_SQL = f"""
SELECT t.year, t.month, CAST(COUNT(*) AS BIGINT) AS accident_count,
       printf('%d-%02d', t.year, t.month) AS period
{_FLAT_JOIN}
GROUP BY t.year, t.month
ORDER BY t.year, t.month
"""


def _count(weight: str | None) -> F.Column:
    """Row count, or the sum of ``weight`` over rows that are already counts."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")


CHART_KEYS = ["year", "month", "hour", "city", "is_night"]


def stored_chart_counts(flat: DataFrame) -> DataFrame:
    """Flat rows counted per (year, month, hour, city, night flag), stored once.

    Every chart is a sum over this table, which has at most one row per hour
    of the calendar, city and flag, so writing all charts reads the fact
    table once. Its count column is ``accident_count``.
    """
    counts = flat.groupBy(*CHART_KEYS).agg(F.count(F.lit(1)).alias("accident_count"))
    return _stored(counts, "chart_counts")


def monthly_trend_of(flat: DataFrame, weight: str | None = None) -> DataFrame:
    return (
        flat.groupBy("year", "month")
        .agg(_count(weight).alias("accident_count"))
        .withColumn("period", period_label("year", "month"))
        .orderBy("year", "month")
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count per observed calendar month, labelled ``yyyy-MM``."""
    return monthly_trend_of(Star.read(spark, folder).flat())


HOURLY_PATTERN_SQL = f"""
SELECT t.hour, CAST(COUNT(*) AS BIGINT) AS accident_count
{_FLAT_JOIN}
GROUP BY t.hour
ORDER BY t.hour
"""


def hourly_pattern_of(flat: DataFrame, weight: str | None = None) -> DataFrame:
    return flat.groupBy("hour").agg(_count(weight).alias("accident_count")).orderBy("hour")


def hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count per hour of day."""
    return hourly_pattern_of(Star.read(spark, folder).flat())


CITY_COUNTS_SQL = f"""
SELECT l.city, CAST(COUNT(*) AS BIGINT) AS accident_count
{_FLAT_JOIN}
WHERE l.city IS NOT NULL
GROUP BY l.city
ORDER BY accident_count DESC, l.city
"""


def city_counts_of(flat: DataFrame, weight: str | None = None) -> DataFrame:
    return (
        flat.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(_count(weight).alias("accident_count"))
        .orderBy(F.col("accident_count").desc(), F.col("city"))
    )


def city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count per non-null city, largest first."""
    return city_counts_of(Star.read(spark, folder).flat())


DAY_NIGHT_PIVOT_SQL = f"""
SELECT l.city,
       CAST(COUNT(*) FILTER (WHERE t.is_night = 0) AS BIGINT) AS "Day",
       CAST(COUNT(*) FILTER (WHERE t.is_night = 1) AS BIGINT) AS "Night"
{_FLAT_JOIN}
WHERE l.city IS NOT NULL
GROUP BY l.city
ORDER BY l.city
"""


def day_night_pivot_of(flat: DataFrame, weight: str | None = None) -> DataFrame:
    """Cross-tab of counts; both columns always exist and empty cells are 0."""
    return (
        flat.where(F.col("city").isNotNull())
        .groupBy("city")
        .pivot("is_night", [0, 1])
        .agg(_count(weight))
        .select(
            "city",
            F.coalesce(F.col("0"), F.lit(0)).cast("long").alias("Day"),
            F.coalesce(F.col("1"), F.lit(0)).cast("long").alias("Night"),
        )
        .orderBy("city")
    )


def day_night_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return day_night_pivot_of(Star.read(spark, folder).flat())


DAY_NIGHT_SHARE_SQL = f"""
WITH p AS ({DAY_NIGHT_PIVOT_SQL.replace('ORDER BY l.city', '')})
SELECT city, 100 * CAST("Day" AS DOUBLE) / ("Day" + "Night") AS "Day",
       100 * CAST("Night" AS DOUBLE) / ("Day" + "Night") AS "Night"
FROM p
ORDER BY city
"""


def day_night_share_of(flat: DataFrame, weight: str | None = None) -> DataFrame:
    total = F.col("Day") + F.col("Night")
    return (
        day_night_pivot_of(flat, weight)
        .select("city", ratio("Day", total, 100.0).alias("Day"), ratio("Night", total, 100.0).alias("Night"))
        .orderBy("city")
    )


def day_night_share(spark: SparkSession, folder: str) -> DataFrame:
    """Day and night counts per city as percentages of the city's total."""
    return day_night_share_of(Star.read(spark, folder).flat())


WEEKEND_NIGHT_CROSSTAB_SQL = f"""
SELECT l.city,
       CAST(COUNT(*) FILTER (WHERE t.is_weekend = 0 AND t.is_night = 0) AS BIGINT) AS weekday_day,
       CAST(COUNT(*) FILTER (WHERE t.is_weekend = 0 AND t.is_night = 1) AS BIGINT) AS weekday_night,
       CAST(COUNT(*) FILTER (WHERE t.is_weekend = 1 AND t.is_night = 0) AS BIGINT) AS weekend_day,
       CAST(COUNT(*) FILTER (WHERE t.is_weekend = 1 AND t.is_night = 1) AS BIGINT) AS weekend_night
{_FLAT_JOIN}
GROUP BY l.city
ORDER BY l.city NULLS LAST
"""


def weekend_night_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per city split by weekend/weekday and night/day; missing cells 0."""
    flat = Star.read(spark, folder).flat()

    def cell(weekend: int, night: int) -> F.Column:
        hit = (F.col("is_weekend") == weekend) & (F.col("is_night") == night)
        return F.count(F.when(hit, F.lit(1)))

    return (
        flat.groupBy("city")
        .agg(
            cell(0, 0).alias("weekday_day"),
            cell(0, 1).alias("weekday_night"),
            cell(1, 0).alias("weekend_day"),
            cell(1, 1).alias("weekend_night"),
        )
        .orderBy(F.col("city").asc_nulls_last())
    )


# Peak bands by hour of day, ends inclusive: evening rush 17-20, late night
# 22-2 across midnight, everything else "other".
EVENING_RUSH_HOURS = [17, 18, 19, 20]
LATE_NIGHT_HOURS = [22, 23, 0, 1, 2]

PEAK_BAND_SHARE_SQL = f"""
WITH b AS (
  SELECT CASE WHEN t.hour IN (17, 18, 19, 20) THEN 'evening_rush'
              WHEN t.hour IN (22, 23, 0, 1, 2) THEN 'late_night'
              ELSE 'other' END AS band
  {_FLAT_JOIN})
SELECT band, CAST(COUNT(*) AS BIGINT) AS accident_count,
       100 * CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM b) AS share_pct
FROM b GROUP BY band
"""


def peak_band_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accidents in the evening rush, the late night and the rest."""
    flat = Star.read(spark, folder).flat()
    band = (
        F.when(F.col("hour").isin(EVENING_RUSH_HOURS), "evening_rush")
        .when(F.col("hour").isin(LATE_NIGHT_HOURS), "late_night")
        .otherwise("other")
    )
    counts = flat.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("accident_count"))
    # At most three rows: the total is a window over the aggregate.
    total = F.sum("accident_count").over(Window.partitionBy())
    return counts.select("band", "accident_count", ratio("accident_count", total, 100.0).alias("share_pct"))


NIGHT_RATE_RATIO_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE t.is_night = 1) AS BIGINT) AS night_accidents,
       CAST(COUNT(*) FILTER (WHERE t.is_night = 0) AS BIGINT) AS day_accidents,
       (CAST(COUNT(*) FILTER (WHERE t.is_night = 1) AS DOUBLE) / 8)
         / NULLIF(CAST(COUNT(*) FILTER (WHERE t.is_night = 0) AS DOUBLE) / 16, 0) AS rate_ratio
{_FLAT_JOIN}
"""

NIGHT_HOURS_PER_DAY = 8
DAY_HOURS_PER_DAY = 16


def night_rate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per night hour over accidents per day hour."""
    flat = Star.read(spark, folder).flat()
    agg = flat.agg(
        F.count(F.when(F.col("is_night") == 1, F.lit(1))).alias("night_accidents"),
        F.count(F.when(F.col("is_night") == 0, F.lit(1))).alias("day_accidents"),
    )
    return agg.withColumn(
        "rate_ratio",
        F.try_divide(
            F.col("night_accidents").cast("double") / NIGHT_HOURS_PER_DAY,
            F.col("day_accidents").cast("double") / DAY_HOURS_PER_DAY,
        ),
    )


# Winter months for the season comparison.
WINTER_MONTHS = [11, 12, 1, 2]

SEASON_SHARE_SQL = f"""
SELECT CASE WHEN t.month IN (11, 12, 1, 2) THEN 'winter' ELSE 'other' END AS season,
       CAST(COUNT(*) AS BIGINT) AS accident_count,
       CAST(COUNT(DISTINCT (t.year, t.month)) AS BIGINT) AS months_observed,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT (t.year, t.month)) AS per_month
{_FLAT_JOIN}
GROUP BY 1
"""


def season_share(spark: SparkSession, folder: str) -> DataFrame:
    """Winter (November-February) volume against the other months, per observed month."""
    flat = Star.read(spark, folder).flat()
    season = F.when(F.col("month").isin(WINTER_MONTHS), "winter").otherwise("other")
    # Reduce to months first; the distinct month count is then a plain count.
    months = flat.groupBy(season.alias("season"), "year", "month").agg(F.count(F.lit(1)).alias("_n"))
    return months.groupBy("season").agg(
        F.sum("_n").cast("long").alias("accident_count"),
        F.count(F.lit(1)).alias("months_observed"),
        ratio(F.sum("_n"), F.count(F.lit(1))).alias("per_month"),
    )


YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH m AS (SELECT t.year, t.month, COUNT(*) AS n {_FLAT_JOIN} GROUP BY t.year, t.month)
SELECT m.year, m.month, CAST(m.n AS BIGINT) AS accident_count,
       CAST(p.n AS BIGINT) AS prior_year_count,
       100 * CAST(m.n - p.n AS DOUBLE) / p.n AS change_pct
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts next to the same month a year earlier, with the change in percent."""
    flat = Star.read(spark, folder).flat()
    months = flat.groupBy("year", "month").agg(F.count(F.lit(1)).alias("accident_count"))
    prior = months.select(
        (F.col("year") + 1).alias("year"), "month", F.col("accident_count").alias("prior_year_count")
    )
    return months.join(prior, ["year", "month"], "left").select(
        "year",
        "month",
        "accident_count",
        "prior_year_count",
        ratio(F.col("accident_count") - F.col("prior_year_count"), "prior_year_count", 100.0).alias("change_pct"),
    )


SEVERITY_MIX_BY_WEATHER_SQL = f"""
SELECT a.weather, a.severity, CAST(COUNT(*) AS BIGINT) AS accident_count,
       100 * CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY a.weather) AS share_pct
{_TYPE_JOIN}
GROUP BY a.weather, a.severity
"""


def severity_mix_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each severity within each weather condition."""
    star = Star.read(spark, folder)
    counts = star.rows("accident_type").groupBy("weather", "severity").agg(
        F.count(F.lit(1)).alias("accident_count")
    )
    # The window runs over the aggregate, one row per attribute pair.
    total = F.sum("accident_count").over(Window.partitionBy("weather"))
    return counts.select("weather", "severity", "accident_count", ratio("accident_count", total, 100.0).alias("share_pct"))


BUSIEST_HOURS_PER_CITY_SQL = f"""
WITH c AS (SELECT l.city, t.hour, COUNT(*) AS n {_FLAT_JOIN} GROUP BY l.city, t.hour),
r AS (SELECT city, hour, n, ROW_NUMBER() OVER (PARTITION BY city ORDER BY n DESC, hour) AS rk FROM c)
SELECT city, CAST(rk AS INTEGER) AS rank, hour, CAST(n AS BIGINT) AS accident_count FROM r WHERE rk <= 3
"""

BUSIEST_HOURS_TOP = 3


def busiest_hours_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The three hours of day with the most accidents in each city."""
    flat = Star.read(spark, folder).flat()
    counts = flat.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("accident_count"))
    # At most 24 rows per city after the aggregate.
    w = Window.partitionBy("city").orderBy(F.col("accident_count").desc(), F.col("hour"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= BUSIEST_HOURS_TOP)
        .select("city", "rank", "hour", "accident_count")
    )


FORMATTED_CITY_MEASURES_SQL = f"""
WITH c AS (
  SELECT l.city, COUNT(*) AS n, SUM(t.is_night) AS night,
         SUM(CAST(round(f.duration_minutes * 10) AS BIGINT)) AS s
  {_FLAT_JOIN}
  GROUP BY l.city)
SELECT city,
       CAST(night AS DOUBLE) / n AS night_ratio,
       CAST(s AS DOUBLE) / (10 * n) AS avg_duration,
       format('{{:.2f}}%', 100 * CAST(night AS DOUBLE) / n) AS night_pct_text,
       CASE WHEN s IS NOT NULL THEN format('{{:,.1f}}', CAST((2 * s + n) // (2 * n) AS DOUBLE) / 10) END AS avg_duration_text
FROM c
"""


def formatted_city_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: night share and average duration, as numbers and display text."""
    flat = Star.read(spark, folder).flat()
    agg = flat.groupBy("city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_night").alias("_night"),
        F.sum(tenths("duration_minutes")).alias("_s"),
    )
    night_ratio = ratio("_night", "_n")
    return agg.select(
        "city",
        night_ratio.alias("night_ratio"),
        ratio("_s", F.col("_n") * 10).alias("avg_duration"),
        display_pct(night_ratio).alias("night_pct_text"),
        display_avg("_s", "_n").alias("avg_duration_text"),
    )


VEHICLES_BY_ROAD_TYPE_SQL = """
SELECT l.road_type, CAST(COUNT(*) AS BIGINT) AS accident_count,
       CAST(SUM(f.vehicles_involved) AS BIGINT) AS vehicles_sum,
       CAST(SUM(f.vehicles_involved) AS DOUBLE) / NULLIF(COUNT(f.vehicles_involved), 0) AS vehicles_avg
FROM fact_accident f JOIN dim_location l ON f.location_id = l.location_id
GROUP BY l.road_type
"""


def vehicles_by_road_type(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles involved per road type: total and mean per accident."""
    star = Star.read(spark, folder)
    v = F.col("vehicles_involved")
    return star.rows("location").groupBy("road_type").agg(
        F.count(F.lit(1)).alias("accident_count"),
        F.sum(v).cast("long").alias("vehicles_sum"),
        ratio(F.sum(v), F.count(v)).alias("vehicles_avg"),
    )


MISSING_LOCATION_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT l.city, l.road_type FROM fact_accident f JOIN dim_location l ON f.location_id = l.location_id),
c AS (SELECT DISTINCT city FROM r WHERE city IS NOT NULL),
t AS (SELECT DISTINCT road_type FROM r WHERE road_type IS NOT NULL)
SELECT c.city, t.road_type FROM c CROSS JOIN t
EXCEPT SELECT city, road_type FROM r
"""


def missing_location_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(city, road_type) pairs with no accident although both values occur.

    The fact rows are first reduced to their distinct pairs (bounded by the
    location dimension). Every city's missing road types are then the set
    difference against all road types seen, so no pair table is built by a
    product of two inputs.
    """
    star = Star.read(spark, folder)
    pairs = star.rows("location").select("city", "road_type").distinct()
    all_roads = F.collect_set("road_type").over(Window.partitionBy())
    per_city = (
        pairs.withColumn("_all", all_roads)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.first("_all").alias("_all"), F.collect_set("road_type").alias("_seen"))
    )
    return per_city.select("city", F.explode(F.array_except("_all", "_seen")).alias("road_type"))


ROLLING_7DAY_CITY_COUNTS_SQL = f"""
WITH d AS (SELECT l.city, make_date(t.year, t.month, t.day) AS day, COUNT(*) AS n {_STAR_JOIN} GROUP BY 1, 2)
SELECT city, day, CAST(n AS BIGINT) AS accident_count,
       CAST(SUM(n) OVER (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_7day_count
FROM d
"""

ROLLING_DAYS = 7


def rolling_7day_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per city with a trailing seven-calendar-day total."""
    star = Star.read(spark, folder)
    rows = star.rows("time", "location")
    days = rows.groupBy("city", F.make_date("year", "month", "day").alias("day")).agg(
        F.count(F.lit(1)).alias("accident_count")
    )
    # The window runs over daily counts: one row per city and day.
    w = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(ROLLING_DAYS - 1), 0)
    )
    return days.select("city", "day", "accident_count", F.sum("accident_count").over(w).cast("long").alias("rolling_7day_count"))


# --------------------------------------------------------------------------
# Integrity
# --------------------------------------------------------------------------

STAR_ROW_RECONCILIATION_SQL = f"""
SELECT CAST((SELECT COUNT(*) FROM fact_accident) AS BIGINT) AS fact_rows,
       CAST((SELECT COUNT(*) {_FLAT_JOIN}) AS BIGINT) AS flat_rows,
       CAST((SELECT COUNT(*) FROM fact_accident) - (SELECT COUNT(*) {_FLAT_JOIN}) AS BIGINT) AS dropped_rows,
       CAST((SELECT COUNT(DISTINCT accident_id) FROM fact_accident) AS BIGINT) AS distinct_accidents
"""


def star_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, rows surviving all three joins, the difference, and distinct accidents."""
    star = Star.read(spark, folder)
    fact = star.fact
    matched = F.lit(True)
    for dim, key, name in (
        ("time", "time_id", "dim_time"),
        ("location", "location_id", "dim_location"),
        ("accident_type", "accident_type_id", "dim_accident_type"),
    ):
        flag = f"_in_{dim}"
        d = star.dimension(dim).select(F.col(key).alias(f"_k_{dim}"), F.lit(True).alias(flag))
        fact = fact.join(d, fact[key] == d[f"_k_{dim}"], "left")
        matched = matched & F.coalesce(F.col(flag), F.lit(False))
    agg = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(matched, F.lit(1))).alias("flat_rows"),
        F.count_distinct("accident_id").alias("distinct_accidents"),
    )
    return agg.select(
        "fact_rows", "flat_rows", (F.col("fact_rows") - F.col("flat_rows")).alias("dropped_rows"), "distinct_accidents"
    )


ORPHAN_FACT_KEYS_SQL = """
SELECT 'time_id' AS key_column, f.time_id AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM fact_accident f WHERE f.time_id NOT IN (SELECT time_id FROM dim_time WHERE time_id IS NOT NULL) GROUP BY f.time_id
UNION ALL
SELECT 'location_id', f.location_id, CAST(COUNT(*) AS BIGINT)
FROM fact_accident f WHERE f.location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL) GROUP BY f.location_id
UNION ALL
SELECT 'accident_type_id', f.accident_type_id, CAST(COUNT(*) AS BIGINT)
FROM fact_accident f WHERE f.accident_type_id NOT IN (SELECT accident_type_id FROM dim_accident_type WHERE accident_type_id IS NOT NULL)
GROUP BY f.accident_type_id
"""


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values absent from their dimension, with the fact rows carrying each."""
    star = Star.read(spark, folder)
    parts = []
    for dim, key in (("time", "time_id"), ("location", "location_id"), ("accident_type", "accident_type_id")):
        missing = star.fact.select(key).join(star.dimension(dim).select(key), key, "left_anti")
        parts.append(
            missing.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(key).alias("key_column"), F.col(key).alias("key_value"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Flat export
# --------------------------------------------------------------------------


def bi_flat_export(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Flatten the star into one wide row per accident and export it as CSV.

    The export is written in parallel part files, each with a header.
    """
    flat = flatten(Star.read(spark, folder))
    write_csv(flat, output_dir or default_output(spark, "flattened_for_bi"))
    return flat


BI_FLAT_EXPORT_SQL = f"""
SELECT f.accident_id, f.duration_minutes, f.vehicles_involved, t.full_datetime, t.year, t.month, t.hour,
       t.day_of_week, t.is_night, t.is_weekend, l.city, l.road_type, a.severity, a.weather
{_FLAT_JOIN}
"""


STAR_SQL_DEFAULT = """
SELECT a.weather, a.severity, SUM(f.vehicles_involved) AS vehicles, MAX(f.duration_minutes) AS longest_closure
FROM dim_accident_type a
JOIN fact_accident f USING (accident_type_id)
GROUP BY ALL
"""


def star_sql(spark: SparkSession, folder: str, statement: str = STAR_SQL_DEFAULT) -> DataFrame:
    """Run a SQL statement over the stored star tables, registered as temporary views."""
    star = Star.read(spark, folder)
    for name in ("fact_accident", "dim_time", "dim_location", "dim_accident_type"):
        star.table(name).createOrReplaceTempView(name)
    return spark.sql(statement)


# --------------------------------------------------------------------------
# Further views of the same star
# --------------------------------------------------------------------------

WEEKDAY_PATTERN_SQL = f"""
SELECT t.day_of_week, CAST(isodow(t.full_datetime) AS INTEGER) AS weekday, CAST(COUNT(*) AS BIGINT) AS accident_count
{_FLAT_JOIN}
GROUP BY 1, 2
ORDER BY weekday
"""


def weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Accident count per day of week, Monday (1) to Sunday (7), for a day-of-week chart."""
    flat = Star.read(spark, folder).flat()
    weekday = (F.weekday("full_datetime") + 1).alias("weekday")
    return (
        flat.groupBy("day_of_week", weekday)
        .agg(F.count(F.lit(1)).alias("accident_count"))
        .orderBy("weekday")
    )


CITY_ROAD_NIGHT_SHARE_SQL = f"""
SELECT l.city, l.road_type,
       CAST(COUNT(*) AS BIGINT) AS total_accidents,
       CAST(SUM(t.is_night) AS BIGINT) AS night_accidents,
       CAST((20000 * SUM(t.is_night) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS night_accident_pct
{_STAR_JOIN}
GROUP BY l.city, l.road_type
ORDER BY night_accident_pct DESC, l.city NULLS LAST, l.road_type NULLS LAST
"""


def city_road_night_share(spark: SparkSession, folder: str) -> DataFrame:
    """Night share per city and road type: the drill-down of the city night report."""
    star = Star.read(spark, folder)
    return _night_counts(star.rows("time", "location"), ["city", "road_type"]).orderBy(
        F.col("night_accident_pct").desc(), F.col("city").asc_nulls_last(), F.col("road_type").asc_nulls_last()
    )


SEVERITY_TREND_BY_YEAR_SQL = """
SELECT t.year, a.severity, CAST(COUNT(*) AS BIGINT) AS accident_count,
       100 * CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY t.year) AS share_pct
FROM fact_accident f
JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_accident_type a ON f.accident_type_id = a.accident_type_id
GROUP BY t.year, a.severity
"""


def severity_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per year and severity with the severity's share of the year."""
    star = Star.read(spark, folder)
    counts = star.rows("time", "accident_type").groupBy("year", "severity").agg(
        F.count(F.lit(1)).alias("accident_count")
    )
    # The window runs over the aggregate: one row per year and severity.
    total = F.sum("accident_count").over(Window.partitionBy("year"))
    return counts.select("year", "severity", "accident_count", ratio("accident_count", total, 100.0).alias("share_pct"))
