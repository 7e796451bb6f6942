"""The seeded test-table job: domains, frequencies and repeatability."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stellate.sources import synthetic as S

ROWS = 200_000


def test_same_rows_whatever_the_partitioning(spark):
    a = S.synthetic_reports(spark, 5000, seed=3, partitions=1)
    b = S.synthetic_reports(spark, 5000, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert S.synthetic_reports(spark, 5000, seed=4).exceptAll(a).count() > 0


def test_domains(spark):
    df = S.synthetic_reports(spark, 20000)
    r = df.agg(
        F.min("accident_datetime").alias("lo"),
        F.max("accident_datetime").alias("hi"),
        F.max(F.dayofmonth("accident_datetime")).alias("max_day"),
        F.min("duration_minutes").alias("min_d"),
        F.min("vehicles_involved").alias("min_v"),
        F.max("vehicles_involved").alias("max_v"),
        F.sum(F.when(F.col("is_night") != (~F.hour("accident_datetime").between(6, 21)).cast("int"), 1).otherwise(0)).alias("bad_night"),
        F.sum(F.when(F.round(F.col("duration_minutes") * 10) != F.col("duration_minutes") * 10, 1).otherwise(0)).alias("two_decimals"),
    ).first()
    assert r.lo.year == 2023 and r.hi.year == 2025 and r.max_day <= 27
    assert r.min_d >= 5.0 and (r.min_v, r.max_v) == (1, 4)
    assert r.bad_night == 0 and r.two_decimals == 0


def _within(counts: dict, values, weights, n: int) -> None:
    total = sum(weights)
    for value, weight in zip(values, weights):
        p = weight / total
        se = math.sqrt(n * p * (1 - p))
        assert abs(counts.get(value, 0) - n * p) <= 4 * se, value


def test_frequencies_follow_the_weights(spark):
    df = S.synthetic_reports(spark, ROWS).cache()
    try:
        for col, values, weights in (
            ("city", S.CITIES, S.CITY_WEIGHTS),
            ("weather", S.WEATHER, S.WEATHER_WEIGHTS),
            ("severity", S.SEVERITIES, S.SEVERITY_WEIGHTS),
            ("road_type", S.ROAD_TYPES, [1.0] * len(S.ROAD_TYPES)),
        ):
            counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
            _within(counts, values, weights, ROWS)
        hours = {r[0]: r[1] for r in df.groupBy(F.hour("accident_datetime")).count().collect()}
        _within(hours, list(range(24)), S.HOUR_WEIGHTS, ROWS)
        months = {r[0]: r[1] for r in df.groupBy(F.month("accident_datetime")).count().collect()}
        _within(months, list(range(1, 13)), S.MONTH_WEIGHTS, ROWS)
        means = {r[0]: r[1] for r in df.groupBy("severity").agg(F.avg("duration_minutes")).collect()}
        for sev, mean in S.SEVERITY_MEAN_MINUTES.items():
            assert abs(means[sev] - mean) < 0.02 * mean
    finally:
        df.unpersist()
