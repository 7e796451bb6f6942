"""Open road closures by hand and by brute force; risk factors against a direct fit."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from stellate.plans.closures import peak_open
from stellate.plans.risk_factors import logistic_fit, risk_factors, severity_risk_factors
from tests.conftest import duckdb_rows

START = datetime(2024, 2, 27)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def peaks(spark, rows):
    closures = spark.createDataFrame(rows, "city string, opened timestamp_ntz, closed timestamp_ntz")
    return {(r["city"], r["day"].isoformat()): (r["closures"], r["peak_open"], r["peak_at"]) for r in peak_open(closures).collect()}


def test_closures_over_several_days_and_back_to_back(spark):
    rows = [
        ("A", at(10), at(12)),
        ("A", at(12), at(14)),  # starts as the first one ends
        ("A", at(20), at(24 * 4)),  # ends at midnight: not open on the fifth day
        ("A", at(24 * 3), at(24 * 3 + 1)),  # starts at midnight
        (None, at(23), at(25)),
        ("B", at(1), at(2)),
        ("B", at(24 * 400), at(24 * 400 + 1)),
    ]
    assert peaks(spark, rows) == {
        ("A", "2024-02-27"): (3, 1, at(10)),
        ("A", "2024-02-28"): (1, 1, at(24)),
        ("A", "2024-02-29"): (1, 1, at(48)),
        ("A", "2024-03-01"): (2, 2, at(72)),
        (None, "2024-02-27"): (1, 1, at(23)),
        (None, "2024-02-28"): (1, 1, at(24)),
        ("B", "2024-02-27"): (1, 1, at(1)),
        ("B", "2025-04-02"): (1, 1, at(24 * 400)),
    }


def test_peaks_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(250):
        opened = rng.randint(0, 24 * 12) * 0.5
        rows.append((rng.choice("AB"), at(opened), at(opened + rng.choice([0.5, 1, 3, 12, 24, 70]))))
    expected = {}
    for city in "AB":
        own = [(o, c) for where, o, c in rows if where == city]
        for day in range(12):
            low, high = at(24 * day), at(24 * day + 24)
            touching = [(o, c) for o, c in own if o < high and c > low]
            if touching:
                moments = {max(o, low) for o, _ in touching}
                most = min((-sum(o <= m < c for o, c in touching), m) for m in moments)
                expected[city, low.date().isoformat()] = (len(touching), -most[0], most[1])
    assert peaks(spark, rows) == expected


SCHEMA = "is_night int, is_weekend int, weather string, road_type string, severity string"


def test_odds_equal_a_fit_of_single_rows(spark):
    rng = np.random.default_rng(6)
    rows, x, y = [], [], []
    for _ in range(3000):
        night, weekend = int(rng.random() < 0.3), int(rng.random() < 0.3)
        weather, road = rng.choice(["Clear", "Rain", "Fog"], p=[0.5, 0.3, 0.2]), rng.choice(["Arterial", "Tunnel"], p=[0.7, 0.3])
        logit = -1 + 0.8 * night - 0.3 * weekend + 0.5 * (weather == "Fog") + 0.2 * (road == "Tunnel")
        severe = rng.random() < 1 / (1 + np.exp(-logit))
        rows.append((night, weekend, str(weather), str(road), rng.choice(["Severe", "Fatal"]) if severe else "Minor"))
        x.append([1, night, weekend, road == "Tunnel", weather == "Fog", weather == "Rain"])
        y.append(severe)
    # All of these share one outcome; they must not disturb the others.
    rows += [(1, 1, "Hail", "Arterial", "Fatal")] * 5 + [(0, 1, None, "Arterial", "Fatal"), (0, 1, "Fog", "Arterial", None)] * 50
    found = {r["term"]: r for r in risk_factors(spark.createDataFrame([(*r[:4], None if r[4] is None else str(r[4])) for r in rows], SCHEMA)).collect()}
    assert list(found) == ["is_night", "is_weekend", "weather=Fog", "weather=Hail", "weather=Rain", "road_type=Tunnel"]
    assert tuple(found["weather=Hail"])[1:] == (5, None, None, None)

    x, y, b = np.array(x, float), np.array(y, float), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        fisher = (x.T * (p * (1 - p))) @ x
        b += np.linalg.solve(fisher, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(fisher)))
    for i, term in enumerate(["is_night", "is_weekend", "road_type=Tunnel", "weather=Fog", "weather=Rain"], 1):
        got = found[term]
        assert got["odds_ratio"] == pytest.approx(np.exp(b[i]), rel=1e-8)
        assert got["odds_low"] == pytest.approx(np.exp(b[i] - 1.96 * errors[i]), rel=1e-7)
        assert got["odds_high"] == pytest.approx(np.exp(b[i] + 1.96 * errors[i]), rel=1e-7)


def test_fits_without_a_single_maximum_give_no_odds(spark):
    same = np.array([[0, 0], [1, 1]], float)
    assert np.isnan(logistic_fit(same, np.array([5.0, 5]), np.array([2.0, 3]))[0]).all()
    # Every row without the term has the same outcome, so its odds grow without end.
    assert np.isnan(logistic_fit(np.array([[0.0], [1]]), np.array([5.0, 5]), np.array([0.0, 3]))[0]).all()
    empty = risk_factors(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in empty] == [("is_night", 0, None, None, None), ("is_weekend", 0, None, None, None)]


def test_row_counts_of_the_stored_star(spark, sf001):
    found = {r["term"]: r["row_count"] for r in severity_risk_factors(spark, sf001).collect()}
    _, expected = duckdb_rows(sf001, """
        SELECT unnest(['is_night', 'is_weekend']), unnest([SUM(is_night), SUM(is_weekend)])
        FROM fact_accident JOIN dim_time USING (time_id) JOIN dim_location USING (location_id)
        JOIN dim_accident_type USING (accident_type_id)
        WHERE severity IS NOT NULL AND weather IS NOT NULL AND road_type IS NOT NULL""")
    assert {k: found[k] for k in ("is_night", "is_weekend")} == dict(expected)
