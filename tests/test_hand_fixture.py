"""Exact expected values on the hand fixture, built end to end from reports."""

from __future__ import annotations

import pytest

from stellate.operators.cube import Cube
from stellate.operators.star import Star
from stellate.operators.star_store import build_star
from stellate.plans import reports as R
from tests.fixtures import HAND_ROWS, reports_frame


def built(spark, tmp_path, raw=HAND_ROWS) -> Star:
    return build_star(reports_frame(spark, raw), str(tmp_path / "star")).star(spark)


def test_time_dimension(spark, tmp_path):
    star = built(spark, tmp_path)
    got = sorted((r.time_id, r.day_of_week, r.is_weekend) for r in star.dim_time.collect())
    assert got == [
        (2024011517, "Monday", 0),
        (2024022900, "Thursday", 0),
        (2025010321, "Friday", 0),
        (2025010322, "Friday", 0),
        (2025010405, "Saturday", 1),
        (2025010506, "Sunday", 1),
        (2025123112, "Wednesday", 0),
    ]


def test_pair_dimensions_number_by_first_appearance(spark, tmp_path):
    star = built(spark, tmp_path)
    assert sorted(tuple(r) for r in star.dim_location.collect()) == [
        (1, "Hanoi", "Highway"),
        (2, "Da Nang", "Bridge"),
        (3, "Hanoi", "Bridge"),
        (4, "Can Tho", "Residential"),
        (5, "Can Tho", "Highway"),
    ]
    assert sorted(tuple(r) for r in star.dim_accident_type.collect()) == [
        (1, "Severe", "Rain"),
        (2, "Minor", "Fog"),
        (3, "Minor", "Clear"),
        (4, "Moderate", "Clear"),
        (5, "Severe", "Storm"),
        (6, "Fatal", "Clear"),
    ]


def test_night_share_and_overall(spark, tmp_path):
    star = built(spark, tmp_path)
    assert [tuple(r) for r in R.night_share_by_city(star).collect()] == [
        ("Da Nang", 3, 2, 66.67),
        ("Hanoi", 3, 2, 66.67),
        ("Can Tho", 2, 0, 0.0),
    ]
    assert tuple(R.overall_night_share(star).first()) == (8, 4, 50.0)


def test_night_share_by_road(spark, tmp_path):
    star = built(spark, tmp_path)
    got = {r.road_type: (r.total_accidents, r.night_accidents) for r in R._night_counts(star.rows("time", "location"), ["road_type"]).collect()}
    assert got == {"Bridge": (4, 3), "Highway": (3, 1), "Residential": (1, 0)}


def test_duration_report_uses_two_rounding_rules(spark, tmp_path):
    star = built(spark, tmp_path)
    assert [tuple(r) for r in R.duration_by_severity(star).collect()] == [
        ("Severe", 4, 90.0, 60.0, 120.0, 90.0, 114.0),
        ("Moderate", 1, 45.0, 45.0, 45.0, 45.0, 45.0),
        ("Minor", 2, 20.3, 20.2, 20.3, 20.2, 20.3),
        ("Fatal", 1, 5.0, 5.0, 5.0, 5.0, 5.0),
    ]


def test_chart_tables(spark, tmp_path):
    flat = built(spark, tmp_path).flat()
    assert [(r.period, r.accident_count) for r in R.monthly_trend_of(flat).collect()] == [
        ("2024-01", 1),
        ("2024-02", 1),
        ("2025-01", 5),
        ("2025-12", 1),
    ]
    assert [tuple(r) for r in R.hourly_pattern_of(flat).collect()] == [
        (0, 1), (5, 2), (6, 1), (12, 1), (17, 1), (21, 1), (22, 1)
    ]
    assert [tuple(r) for r in R.day_night_pivot_of(flat).collect()] == [
        ("Can Tho", 2, 0),
        ("Da Nang", 1, 2),
        ("Hanoi", 1, 2),
    ]
    for r in R.day_night_share_of(flat).collect():
        assert r.Day + r.Night == pytest.approx(100.0)


def test_cube_drilldown_and_month_counts(spark, tmp_path):
    cube = Cube(built(spark, tmp_path))
    drill = cube.query(["city", "road_type"], ["accident_count", "avg_duration"], {"severity": "Severe", "year": 2025})
    assert sorted(tuple(r) for r in drill.collect()) == [("Da Nang", "Bridge", 1, 60.0), ("Hanoi", "Highway", 2, 90.0)]
    months = cube.query(["year", "month"], ["accident_count"])
    assert sorted(tuple(r) for r in months.collect()) == [(2024, 1, 1), (2024, 2, 1), (2025, 1, 5), (2025, 12, 1)]


def test_pinned_night_member_overrides_day_slice(spark, tmp_path):
    cube = Cube(built(spark, tmp_path))
    plain = {r.city: r.night_ratio for r in cube.query(["city"], ["accident_count", "night_ratio"]).collect()}
    assert plain["Can Tho"] is None
    assert plain["Da Nang"] == pytest.approx(2 / 3) and plain["Hanoi"] == pytest.approx(2 / 3)
    sliced = {r.city: r.night_ratio for r in cube.query(["city"], ["accident_count", "night_ratio"], {"is_night": 0}).collect()}
    assert sliced == {"Can Tho": None, "Da Nang": 2.0, "Hanoi": 2.0}


def test_pinned_attribute_on_rows_spreads_its_member(spark, tmp_path):
    cube = Cube(built(spark, tmp_path))
    rows = cube.query(["city", "is_night"], ["accident_count", "night_accidents"]).collect()
    got = {(r.city, r.is_night): (r.accident_count, r.night_accidents) for r in rows}
    assert got[("Hanoi", 0)] == (1, 2) and got[("Hanoi", 1)] == (2, 2)


def test_pinned_member_stays_within_its_subtotal_level(spark, tmp_path):
    rows = [(*r[:2], None, *r[3:]) if r[2] == "Da Nang" else r for r in HAND_ROWS]
    cells = Cube(built(spark, tmp_path, rows)).query(
        rows=["city", "is_night"], measures=["night_accidents"], cube=True, level_column="level"
    )
    nights = {(r.level, r.city): r.night_accidents for r in cells.where("is_night = 1 or level in ('01', '11')").collect()}
    assert nights["00", None] == nights["01", None] == 2
    assert nights["00", "Hanoi"] == 2
    assert nights["10", None] == nights["11", None] == sum(n for (level, _), n in nights.items() if level == "01" and n)


def test_slicer_on_a_pinned_attribute_picks_rows_last(spark, tmp_path):
    cube = Cube(built(spark, tmp_path))
    cells = cube.query(rows=["city", "is_night"], measures=["night_accidents"], slicer={"is_night": 0}).collect()
    assert {r.is_night for r in cells} == {0}
    assert {r.city: r.night_accidents for r in cells}["Hanoi"] == 2


def test_shares_of_trillions_round_exactly(spark):
    from stellate.functions.numeric import half_up_pct

    counts = spark.createDataFrame([(2_024_847_847_043, 2_595_245_843_701)], "part long, total long")
    assert counts.select(half_up_pct("part", "total")).first()[0] == 78.02


def test_rollup_levels_add_up(spark, tmp_path):
    cube = Cube(built(spark, tmp_path))
    cells = cube.query(["year", "month"], ["accident_count"], rollup=True, level_column="lvl").collect()
    by_level = {}
    for r in cells:
        by_level.setdefault(r.lvl, 0)
        by_level[r.lvl] += r.accident_count
    assert by_level == {"00": 8, "01": 8, "11": 8}


def test_late_minute_report_flattens_to_first_report_of_hour(spark, tmp_path):
    extra = ("ACC-000008", "2025-01-04 05:40:00", "Hanoi", "Bridge", "Clear", "Minor", 20.0, 0, 1)
    star = built(spark, tmp_path, HAND_ROWS + [extra])
    assert star.dim_time.count() == 7
    row = star.flat().where("accident_id = 'ACC-000008'").first()
    assert str(row.full_datetime) == "2025-01-04 05:00:00" and row.is_night == 1


def test_null_city_is_a_member_but_not_a_chart_city(spark, tmp_path):
    extra = ("ACC-000008", "2025-01-06 10:00:00", None, "Bridge", "Clear", "Minor", 20.0, 0, 1)
    star = built(spark, tmp_path, HAND_ROWS + [extra])
    assert star.dim_location.where("city IS NULL").first().location_id == 6
    assert star.flat().count() == 9
    assert None in [r.city for r in R.night_share_by_city(star).collect()]
    assert None not in [r.city for r in R.city_counts_of(star.flat()).collect()]
    assert None not in [r.city for r in R.day_night_pivot_of(star.flat()).collect()]


def test_null_duration_counts_in_cube_divisor_only(spark, tmp_path):
    extra = ("ACC-000008", "2025-01-06 10:00:00", "Hanoi", "Highway", "Rain", "Severe", None, 0, 1)
    star = built(spark, tmp_path, HAND_ROWS + [extra])
    severe = [r for r in R.duration_by_severity(star).collect() if r.severity == "Severe"][0]
    assert (severe.accident_count, severe.avg_duration_min) == (5, 90.0)
    cube = Cube(star)
    avg = {r.severity: r.avg_duration for r in cube.query(["severity"], ["accident_count", "avg_duration"]).collect()}
    assert avg["Severe"] == pytest.approx(72.0)


def test_null_severity_kept_by_cube_not_by_duration_report(spark, tmp_path):
    extra = ("ACC-000008", "2025-01-06 10:00:00", "Hanoi", "Highway", "Rain", None, 30.0, 0, 1)
    star = built(spark, tmp_path, HAND_ROWS + [extra])
    assert None not in [r.severity for r in R.duration_by_severity(star).collect()]
    assert None in [r.severity for r in Cube(star).query(["severity"], ["accident_count"]).collect()]


def test_null_timestamp_fails_the_build(spark, tmp_path):
    extra = ("ACC-000008", None, "Hanoi", "Highway", "Rain", "Severe", 30.0, 0, 1)
    with pytest.raises(Exception, match="accident_datetime is null"):
        build_star(reports_frame(spark, HAND_ROWS + [extra]), str(tmp_path / "star"))


def test_daytime_only_input_still_has_night_column(spark, tmp_path):
    day_rows = [r for r in HAND_ROWS if r[7] == 0]
    flat = built(spark, tmp_path, day_rows).flat()
    pivot = R.day_night_pivot_of(flat)
    assert pivot.columns == ["city", "Day", "Night"]
    assert all(r.Night == 0 for r in pivot.collect())


def test_published_night_table_is_reproduced(spark, tmp_path):
    published = [
        ("Can Tho", 2085, 738, 35.4),
        ("Da Nang", 3622, 1280, 35.34),
        ("Hai Phong", 3131, 1085, 34.65),
        ("Nha Trang", 2053, 692, 33.71),
        ("Ho Chi Minh City", 7843, 2615, 33.34),
        ("Hanoi", 7266, 2407, 33.13),
    ]
    raw = []
    for city, total, night, _ in published:
        for i in range(total):
            hour = 23 if i < night else 12
            raw.append((f"ACC-{len(raw):06d}", f"2024-03-0{1 + i % 7} {hour:02d}:00:00", city, "Highway", "Clear", "Minor", 20.0, int(hour == 23), 1))
    star = built(spark, tmp_path, raw)
    assert [tuple(r) for r in R.night_share_by_city(star).collect()] == published
    overall = R.overall_night_share(star).first()
    assert (overall.total_accidents, overall.night_accidents) == (26000, 8817)


def test_report_files_match_the_reports_they_store(spark, tmp_path):
    load = build_star(reports_frame(spark, HAND_ROWS), str(tmp_path / "star"))
    star = load.star(spark)
    out = str(tmp_path / "out")
    returned = R.night_share_report(spark, load.folder, out)
    expected = [tuple(r) for r in R.night_share_by_city(star).collect()]
    assert [tuple(r) for r in returned.collect()] == expected
    written = spark.read.option("header", True).csv(f"{out}/night_accident_pct").collect()
    assert [(r.city, int(r.total_accidents), int(r.night_accidents), float(r.night_accident_pct)) for r in written] == expected
    overall = spark.read.option("header", True).csv(f"{out}/night_accident_pct_overall").first()
    assert (int(overall.total_accidents), int(overall.night_accidents), float(overall.night_accident_pct)) == (8, 4, 50.0)

    durations = R.duration_report(spark, load.folder, out)
    assert [tuple(r) for r in durations.collect()] == [tuple(r) for r in R.duration_by_severity(star).collect()]


def test_charts_from_stored_counts_match_charts_from_rows(spark, tmp_path):
    star = built(spark, tmp_path)
    flat = star.flat()
    counts = R.stored_chart_counts(flat)
    for chart in (R.monthly_trend_of, R.hourly_pattern_of, R.city_counts_of, R.day_night_pivot_of, R.day_night_share_of):
        direct = [tuple(r) for r in chart(flat).collect()]
        summed = [tuple(r) for r in chart(counts, "accident_count").collect()]
        assert summed == direct, chart.__name__
        assert chart(counts, "accident_count").dtypes == chart(flat).dtypes, chart.__name__
