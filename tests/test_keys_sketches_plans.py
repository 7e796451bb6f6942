"""Surrogate keys, approximate answers and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellate.operators.keys import number_by_first_seen
from stellate.operators.star import Star
from stellate.plans import feed_checks, reports
from stellate.sources.tables import read_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions,width", [(1, 1 << 20), (5, 3), (13, 1)])
def test_keys_are_dense_and_ignore_order_and_partitioning(spark, partitions, width):
    members = spark.range(0, 200).select(
        (F.col("id") * 7 % 200 * 3 + 11).alias("first_seq"), F.concat(F.lit("m"), F.col("id")).alias("name")
    )
    shuffled = members.orderBy(F.rand(7)).repartition(partitions)
    keyed = number_by_first_seen(shuffled, "first_seq", "key", bucket_width=width)
    got = sorted((r.first_seq, r.key) for r in keyed.collect())
    assert [k for _, k in got] == list(range(1, 201))


def test_accident_keys_repeat_across_partitionings(spark, sf0001):
    a = feed_checks.accident_surrogate_keys(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = feed_checks.accident_surrogate_keys(spark, sf0001)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_approx_distinct_within_stated_error(spark, sf001):
    approx = feed_checks.approx_distinct_accidents_by_city_month(spark, sf001)
    exact = (
        read_reports(spark, sf001)
        .groupBy("city", F.year("accident_datetime").alias("year"), F.month("accident_datetime").alias("month"))
        .agg(F.count_distinct("accident_id").alias("exact"))
    )
    joined = approx.join(exact, [approx.city.eqNullSafe(exact.city), approx.year == exact.year, approx.month == exact.month])
    rows = joined.select("approx_accidents", "exact").collect()
    within = [abs(r.approx_accidents - r.exact) <= max(2, 0.05 * r.exact) for r in rows]
    assert sum(within) >= 0.95 * len(rows)


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = {r.severity: r for r in reports.approx_duration_quantiles(spark, sf001).collect()}
    star = Star.read(spark, sf001)
    rows = star.rows("accident_type").where("duration_minutes IS NOT NULL")
    for sev, r in approx.items():
        values = sorted(x[0] for x in rows.where(F.col("severity").eqNullSafe(F.lit(sev))).select("duration_minutes").collect())
        m = len(values)
        for q, v in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * m) <= 0.01 * m + 1


def test_star_reports_use_broadcast_joins_and_no_python(spark, sf001):
    for df in (
        reports.night_share_by_city(Star.read(spark, sf001)),
        reports.duration_by_severity(Star.read(spark, sf001)),
        reports.monthly_trend(spark, sf001),
    ):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert "EvalPython" not in plan


def test_reports_join_only_the_dimensions_they_use(spark, sf001):
    plan = plan_of(reports.vehicles_by_road_type(spark, sf001))
    assert "dim_location" in plan and "dim_time" not in plan and "dim_accident_type" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(reports.night_pct_by_road(spark, sf001))
    fact_scan = [line for line in plan.splitlines() if "fact_accident.parquet" in line][0]
    assert "ReadSchema: struct<time_id:bigint,location_id:bigint>" in fact_scan


def test_slice_filter_reaches_the_scan(spark, sf001):
    from stellate.plans import cube_queries

    plan = plan_of(cube_queries.cube_drilldown(spark, sf001))
    assert "PushedFilters: [IsNotNull(severity), EqualTo(severity,Severe)" in plan
    assert "EqualTo(year,2025)" in plan


def test_first_report_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(feed_checks.first_report_per_accident(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
