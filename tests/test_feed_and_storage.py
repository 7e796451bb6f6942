"""CSV feed rules, export round trips, stored loads and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellate.operators import merge
from stellate.operators.merge import distinct_by_key, read_upserted, replace_by_key, upsert
from stellate.operators.star_store import build_star, read_stored_star
from stellate.plans.ingest import write_raw_csv
from stellate.schema import RAW_COLUMNS
from stellate.sources.feed_csv import judge_lines, lines_of_files
from stellate.sources.tables import read_reports
from tests.conftest import rows_of

HEADER = ",".join(RAW_COLUMNS)


def judged(spark, lines):
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    return judge_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


def test_line_rules(spark):
    # Made-up feed lines, one per rule.
    lines = [
        "\ufeff" + HEADER + "\r",
        'ACC-1,2024-01-02 03:00:00,"Kessa, Upper",Tunnel,Clear,Minor,20.5,1,2\r',
        'ACC-2,2024-01-02 03:00:00,"Say ""hi""", Velmora ,Rain,,,,',
        "",
        "ACC-3,,Velmora,Tunnel,Clear,Minor,20.5,1,2",
        "ACC-4,2024/01/02 03h,Velmora,Tunnel,Clear,Minor,20.5,1,2",
        'ACC-5,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,"20,5",1,2',
        "ACC-6,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1,n/a",
        "ACC-7,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1,2,extra",
        '"ACC-8,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1,2',
        "ACC-9,2024-02-30 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1,2",
        "ACC-10,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1,2\r\r",
        "ACC-11,2024-01-02 03:00:00,Velmora,Tunnel,Clear,Minor,20.5,1",
    ]
    out = {r.line_no: r for r in judged(spark, lines).collect()}
    assert out[1].status == "skipped" and out[4].status == "skipped"
    good = {n for n, r in out.items() if r.status == "good"}
    assert good == {2, 3}
    assert out[2].city == "Kessa, Upper" and out[2].duration_minutes == 20.5 and out[2].is_night == 1
    assert out[2].accident_datetime == dt.datetime(2024, 1, 2, 3)
    assert out[3].city == 'Say "hi"' and out[3].road_type == " Velmora "
    assert out[3].severity is None and out[3].vehicles_involved is None
    assert all(out[n].status == "bad" for n in range(5, 14))


def test_whole_files_split_into_numbered_lines(spark):
    # Made-up file contents.
    files = spark.createDataFrame([("a.csv", "h\nx\n\ny"), ("b.csv", "h\r\nz\r\n")], "file_name string, value string")
    got = sorted(tuple(r) for r in lines_of_files(files).collect())
    assert got == [("a.csv", 1, "h"), ("a.csv", 2, "x"), ("a.csv", 3, ""), ("a.csv", 4, "y"), ("b.csv", 1, "h\r"), ("b.csv", 2, "z\r")]


def test_raw_csv_export_round_trips_through_the_parser(spark, sf0001, tmp_path):
    reports = read_reports(spark, sf0001)
    path = write_raw_csv(reports, str(tmp_path / "raw_csv"))
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    back = judge_lines(lines_of_files(files))
    assert back.where("status = 'bad'").count() == 0
    parsed = rows_of(back.where("status = 'good'").select(*RAW_COLUMNS))
    original = rows_of(reports.select(*RAW_COLUMNS))
    assert sorted(parsed, key=repr) == sorted(original, key=repr)


def test_second_load_replaces_the_first(spark, sf0001, odd, tmp_path):
    target = str(tmp_path / "star")
    build_star(read_reports(spark, odd), target)
    load = build_star(read_reports(spark, sf0001), target)
    star = read_stored_star(spark, target)
    assert star.fact.count() == load.row_counts["fact_accident"] == read_reports(spark, sf0001).count()


def test_insert_if_absent_keeps_one_row_per_key(spark, tmp_path):
    path = str(tmp_path / "t")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    for _ in range(2):
        upsert(spark, path, batch.distinct(), "k", distinct_by_key("k"), buckets=4)
    assert sorted(tuple(r) for r in read_upserted(spark, path).select("k", "v").collect()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("rows", [1, 7])
def test_newest_published_load_is_current(spark, tmp_path, rows):
    from stellate.operators.star_store import current_load, publish

    target = str(tmp_path / "p")
    assert current_load(spark, target) is None
    for i in range(rows):
        publish(spark, target, f"2026010{i}")
    assert current_load(spark, target).endswith(f"loads/2026010{rows - 1}")


def test_a_stopped_upsert_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    batch = lambda *rows: spark.createDataFrame(list(rows), "k long, v string")
    stored = lambda: sorted(tuple(r) for r in read_upserted(spark, path).collect())
    upsert(spark, path, batch((1, "a"), (2, "b")), "k", replace_by_key("k"), buckets=3)
    publish = merge.publish_state

    def stop(*args):
        raise RuntimeError("stopped before publication")

    monkeypatch.setattr(merge, "publish_state", stop)
    with pytest.raises(RuntimeError):
        upsert(spark, path, batch((2, "c"), (3, "d")), "k", replace_by_key("k"))
    assert stored() == [(1, "a"), (2, "b")]
    monkeypatch.setattr(merge, "publish_state", publish)
    upsert(spark, path, batch((2, "c"), (3, "d")), "k", replace_by_key("k"))
    assert stored() == [(1, "a"), (2, "c"), (3, "d")]


def test_long_quoted_fields_parse_and_open_quotes_do_not(spark):
    from stellate.sources.feed_csv import judge_lines

    # Made-up lines of a feed file.
    line = 'ACC-000000001,2024-01-01 10:00:00,"{}",Tunnel,Rain,Minor,5.0,0,1'
    long = "x, " * 40_000 + 'said ""so""'
    rows = [("f", 2, line.format(long)), ("f", 3, line.format("y" * 100_000).replace('y",', "y,"))]
    judged = judge_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    found = {r["line_no"]: r for r in judged}
    assert found[2]["status"] == "good" and found[2]["city"] == long.replace('""', '"')
    assert found[3]["status"] == "bad"


def test_csv_reports_keep_text_unchanged(spark, tmp_path):
    from stellate.sources.csv_export import write_csv

    cities = [" Velmora", "Velmora ", "Velmora", 'The "Old" Port', "Ost, West", None]
    path = write_csv(spark.createDataFrame([(c, 1) for c in cities], "city string, n int"), str(tmp_path / "csv"))
    read = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(map(repr, (r["city"] for r in read.collect()))) == sorted(map(repr, cities))


def test_final_hours_drop_reports_that_come_later(spark, tmp_path):
    from stellate.schema import REPORT_SCHEMA
    from stellate.streaming.jobs import watermarked_hourly_counts_stream

    # Made-up reports: the second batch holds one for an hour that is final by then.
    day = lambda d, h: dt.datetime(2025, 3, d, h, 10)
    row = lambda seq, at: (f"ACC-{seq}", at, "Ost", "Tunnel", "Rain", "Minor", 5.0, 0, 1, seq, at, None)
    raw, table, checkpoint = (str(tmp_path / n) for n in ("raw", "table", "checkpoint"))
    for batch in ([row(1, day(1, 8)), row(2, day(1, 8)), row(3, day(4, 9))], [row(4, day(1, 8)), row(5, day(8, 9))]):
        spark.createDataFrame(batch, REPORT_SCHEMA).coalesce(1).withColumn("seq_range", F.lit(0).cast("long")).write.mode(
            "append"
        ).partitionBy("seq_range").parquet(raw)
        watermarked_hourly_counts_stream(spark, raw, table, checkpoint)
    found = {(r.city, r.hour_start): r.report_count for r in spark.read.parquet(table).collect()}
    assert found == {("Ost", dt.datetime(2025, 3, 1, 8)): 2, ("Ost", dt.datetime(2025, 3, 4, 9)): 1}
