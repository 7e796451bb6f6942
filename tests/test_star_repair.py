"""Repairs of a stored star: nothing is lost, and a second run changes nothing."""

from __future__ import annotations

from datetime import datetime

import pytest

from stellate.operators.star import Star
from stellate.plans.star_repair import repair_star, unify_cities
from stellate.schema import DIM_ACCIDENT_TYPE_SCHEMA, DIM_LOCATION_SCHEMA, DIM_TIME_SCHEMA, FACT_SCHEMA, STAR_TABLES
from tests.conftest import rows_of, same_rows

NOON = datetime(2024, 1, 1, 12, 30)


def star(spark, facts, locations=((1, "A", "Tunnel"),), hours=((2024010112, NOON, 2024, 1, 1, 12, "Monday", 1, 0),)) -> Star:
    frame = spark.createDataFrame
    return Star(
        frame(facts, FACT_SCHEMA), frame(hours, DIM_TIME_SCHEMA), frame(locations, DIM_LOCATION_SCHEMA),
        frame([(1, "Minor", "Fog")], DIM_ACCIDENT_TYPE_SCHEMA),
    )


def unchanged(spark, job, load, target) -> bool:
    first = load.star(spark)
    second = job(first, target).star(spark)
    return all(same_rows(rows_of(first.table(t)), rows_of(second.table(t))) for t in STAR_TABLES)


def test_city_spellings_become_one_member(spark, tmp_path):
    places = [
        (7, "Hòa", "Tunnel"), (3, "Hòa\t", "Tunnel"), (4, " HÒA　", None), (5, "Hòa", None),
        (8, None, "Tunnel"), (6, None, "Tunnel"), (9, "Hoa", "Tunnel"), (2, "hòa", "Overpass"),
    ]
    facts = [(f"ACC-{i}", 2024010112, k, 1, 1.0, 1, 1) for i, k in enumerate([7, 7, 3, 4, 5, 8, 6, 9, 2, 2, 99])]
    load = unify_cities(star(spark, facts, places), str(tmp_path))
    new = load.star(spark)
    # 'Hòa' has three rows, more than any other spelling.
    assert same_rows(rows_of(new.dim_location), [
        (3, "Hòa", "Tunnel"), (4, "Hòa", None), (6, None, "Tunnel"), (9, "Hoa", "Tunnel"), (2, "Hòa", "Overpass"),
    ])
    assert [r["location_id"] for r in new.fact.orderBy(new.fact.accident_id.substr(5, 9).cast("int")).collect()] == [3, 3, 3, 4, 4, 6, 6, 9, 2, 2, 99]
    assert unchanged(spark, unify_cities, load, str(tmp_path))


def test_repeats_are_filled_up_and_conflicts_and_odd_hours_set_aside(spark, tmp_path):
    facts = [
        ("ACC-1", 2024010112, 1, 1, None, 2, 1), ("ACC-1", 2024010112, 1, 1, 5.0, None, 1),
        ("ACC-2", 2024010123, 1, 1, 1.0, 1, 1), ("ACC-2", 2024010123, 1, 1, 2.0, 1, 1), ("ACC-2", 2024010123, 1, 1, 2.0, 1, 1),
        ("ACC-3", 2024023001, 1, 1, 1.0, 1, 1), ("ACC-4", 2024010124, 1, 1, 1.0, 1, 1), ("ACC-5", -5, 1, 1, 1.0, 1, 1),
    ]
    hours = [(2024010112, NOON, 2024, 1, 1, 12, "Friday", 1, 1), (2024130101, NOON, 2024, 13, 1, 1, "Monday", 1, 0)]
    load = repair_star(star(spark, facts, hours=hours), str(tmp_path))
    new = load.star(spark)
    assert same_rows(rows_of(new.fact), [("ACC-1", 2024010112, 1, 1, 5.0, 2, 1), *facts[2:5]])
    assert same_rows(rows_of(new.dim_time), [
        (2024010112, NOON, 2024, 1, 1, 12, "Monday", 0, 0), (2024010123, datetime(2024, 1, 1, 23), 2024, 1, 1, 23, "Monday", 1, 0),
    ])
    aside = next((tmp_path / "repairs").iterdir())
    read = lambda name: rows_of(spark.read.parquet(str(aside / name)))
    assert {r[0] for r in read("quarantined_fact")} == {"ACC-3", "ACC-4", "ACC-5"} and len(read("quarantined_time")) == 1
    assert same_rows(read("conflicts"), facts[2:5])
    assert unchanged(spark, repair_star, load, str(tmp_path))


@pytest.mark.parametrize("job", [unify_cities, repair_star])
def test_the_stored_star_is_stable_after_one_run(spark, odd, tmp_path, job):
    assert unchanged(spark, job, job(Star.read(spark, odd), str(tmp_path)), str(tmp_path))
