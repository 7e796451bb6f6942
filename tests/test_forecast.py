"""The accident forecast: no worse than a plain rule, blind to later days, complete for every city."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, timedelta

import pytest

from stellate.plans.forecast import city_accident_forecast, forecast_accidents
from tests.conftest import data_root, duckdb_rows

DAILY_SQL = """
SELECT city, make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT)) AS day, COUNT(*) AS n
FROM fact_accident JOIN dim_time USING (time_id) JOIN dim_location USING (location_id) GROUP BY ALL
"""


def plain_rule(counts: dict, cities: set, last: date) -> dict:
    """Each city's daily mean of the four weeks before the last four, times last year's change."""
    total = Counter()
    for (_, day), n in counts.items():
        total[day] += n
    span = lambda get, oldest: sum(get(last - timedelta(days=oldest - i)) for i in range(28))
    now, before = (span(lambda day: total[day], oldest) for oldest in (391, 419))
    change = now / before if now and before else 1
    return {city: span(lambda day: counts.get((city, day), 0), 55) / 28 * change for city in cities}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_plain_rule(spark, scale):
    folder = os.path.join(data_root(), scale)
    counts = {(city, day): n for city, day, n in duckdb_rows(folder, DAILY_SQL)[1]}
    cities, last = {city for city, _ in counts}, max(day for _, day in counts)
    found = {(r["city"], r["day"]): r for r in city_accident_forecast(spark, folder).collect()}
    assert set(found) == {(city, last + timedelta(days=i)) for city in cities for i in range(-27, 29)}
    assert all(r["forecast"] >= 0 for r in found.values())
    plain, errors = plain_rule(counts, cities, last), [0.0, 0.0]
    for (city, day), r in found.items():
        if day > last:
            assert r["accident_count"] is None
            continue
        assert r["accident_count"] == counts.get((city, day), 0)
        errors[0] += (r["forecast"] - r["accident_count"]) ** 2
        errors[1] += (plain[city] - r["accident_count"]) ** 2
    assert errors[0] <= errors[1]


def test_later_days_do_not_change_the_look_back(spark):
    last = date(2025, 3, 1)
    old = [(city, last - timedelta(days=i)) for i in range(28, 500) for city in ("A", "A", None)]
    few, many = [("A", last)], [("A", last)] * 50 + [("New", last - timedelta(days=3))] * 9
    results = []
    for late in (few, many):
        rows = forecast_accidents(spark.createDataFrame(old + late, "city string, day date")).collect()
        results.append({(r["city"], r["day"]): r["forecast"] for r in rows})
    past = {key: value for key, value in results[0].items() if key[1] <= last}
    assert past == {key: results[1][key] for key in past}
    # Steady counts are continued as they are.
    assert past["A", last] == pytest.approx(2) and past[None, last] == pytest.approx(1)
    assert results[1]["New", last] == 0 and results[1]["New", last + timedelta(days=1)] > 0
    assert results[1]["A", last + timedelta(days=1)] > results[0]["A", last + timedelta(days=1)]


def test_no_accidents_no_forecast(spark):
    assert forecast_accidents(spark.createDataFrame([], "city string, day date")).count() == 0
