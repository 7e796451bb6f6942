"""Exact quantiles, late-report estimates by hand, and cube questions answered without the facts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stellate.operators.cube import Cube
from stellate.operators.quantiles import exact_quantiles
from stellate.operators.star import Star
from stellate.plans.cube_aggregates import store_aggregates
from stellate.plans.report_delays import estimate_late_reports, late_report_estimates
from tests.conftest import duckdb_rows, rows_of, same_rows


@pytest.mark.parametrize("spread", [0, 5, 1 << 20, 1 << 45])
def test_quantiles_of_values_without_repeats(spark, spread):
    rng = random.Random(spread)
    values = {(city, kind): [rng.randint(-spread, spread) for _ in range(rng.choice([1, 2, 300]))] for city in ("A", None) for kind in (0, 1)}
    rows = [(*key, v) for key, own in values.items() for v in [*own, None]]
    found = exact_quantiles(spark.createDataFrame(rows, "city string, kind int, v long"), ["city", "kind"], "v", [0, 0.5, 0.99, 1]).collect()
    assert {(r["city"], r["kind"]): r["n"] for r in found} == {key: len(own) for key, own in values.items()}
    for r in found:
        assert list(r)[3:] == pytest.approx(np.quantile(values[r["city"], r["kind"]], [0, 0.5, 0.99, 1]), rel=1e-12, abs=1e-6)


def test_quantiles_of_nothing(spark):
    assert exact_quantiles(spark.createDataFrame([], "k int, v long"), ["k"], "v", [0.5]).count() == 0


def test_late_reports_by_hand():
    # Month 10: 8 accidents at once, 2 a month later; month 11: 6 at once, 3 later; month 12: 5 at once.
    counts = {(10, 0): 8, (10, 1): 2, (11, 0): 6, (11, 1): 3, (12, 0): 5}
    found = {(v, m): rest for v, m, *rest in estimate_late_reports(counts)}
    assert found[10, 10] == [8, 8.0, 10]
    assert found[11, 10] == [10, 10.0, 10]
    assert found[11, 11] == [6, pytest.approx(6 * 10 / 8), 9]
    assert found[12, 12] == [5, pytest.approx(5 * 19 / 14), 5]
    assert found[12, 11] == [9, 9.0, 9] and len(found) == 6


def test_late_reports_by_definition():
    rng = random.Random(3)
    counts = {(m, d): rng.randint(0, 20) for m in range(5, 12) for d in (0, 1, 2, 4) if rng.random() < 0.9}
    upto = lambda last, age: sum(n for (m, d), n in counts.items() if m <= last and d <= age)
    for v, m, reported, estimated, final in estimate_late_reports(counts):
        expected = float(sum(n for (k, d), n in counts.items() if k == m and d <= v - m))
        assert reported == expected and final == sum(n for (k, _), n in counts.items() if k == m)
        for age in range(v - m + 1, 30):
            expected *= upto(v - age, age) / upto(v - age, age - 1) if upto(v - age, age - 1) else 1
        assert estimated == pytest.approx(expected)
    assert estimate_late_reports({}) == []


def test_late_report_counts_of_the_feed(spark, sf001):
    found = late_report_estimates(spark, sf001)
    _, expected = duckdb_rows(sf001, "SELECT COUNT(DISTINCT accident_id) FROM accident_reports")
    last = found.agg({"as_of_month": "max"}).first()[0]
    assert found.where(found.as_of_month == last).agg({"reported_count": "sum"}).first()[0] == expected[0][0]


@pytest.mark.parametrize("rows,slicer", [(["city"], {"is_night": 1}), (["severity"], {"city": None}), ([], {"year": 2024}), (["weather"], {})])
def test_aggregates_answer_like_the_facts(spark, odd, tmp_path, rows, slicer):
    star = Star.read(spark, odd)
    cube = store_aggregates(star, str(tmp_path))
    measures = ["accident_count", "duration_sum", "vehicles_sum", "night_ratio", "avg_duration"]
    answer = cube.query(rows, measures if "severity" not in rows else measures[:3], slicer)
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "fact_accident" not in plan and "Join" not in plan
    # The aggregates hold rows with all three keys in their dimensions.
    facts = star.flat().select(star.fact.columns)
    full = Cube(Star(facts, star.dim_time, star.dim_location, star.dim_accident_type))
    assert same_rows(rows_of(answer), rows_of(full.query(rows, answer.columns[len(rows):], slicer)))


def test_questions_beyond_the_aggregates_are_refused(spark, odd, tmp_path):
    cube = store_aggregates(Star.read(spark, odd), str(tmp_path))
    assert cube.chosen(["year"]) == "by_month" and cube.chosen(["severity", "city"]) == "by_place"
    with pytest.raises(KeyError):
        cube.query(["hour"])
