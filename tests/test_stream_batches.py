"""Micro-batches follow the amount of data, and each moves its rows between tasks once."""

from __future__ import annotations

from datetime import datetime, timedelta

from stellate.schema import RAW_COLUMNS, REPORT_SCHEMA
from stellate.streaming import cube_refresh, jobs
from tests.conftest import steps

START = datetime(2024, 5, 3, 21)


def made_up_reports(spark, first: int, last: int):
    at = lambda seq: START + timedelta(hours=seq)
    rows = [(f"ACC-{s % 40}", at(s), "A", "Tunnel", "Fog", "Minor", 1.5, 0, 1, s, at(s), f"text {s}") for s in range(first, last)]
    return spark.createDataFrame(rows + rows[:5], REPORT_SCHEMA)


def test_many_small_feed_files_share_a_micro_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(6):
        # Made-up lines of a feed file.
        line = f"ACC-00000000{i},2024-01-01 10:00:00,A,Tunnel,Rain,Minor,5.0,0,1"
        (landing / f"{i}.csv").write_text(",".join(RAW_COLUMNS) + f"\n{line}\n")
    for name, limit, batches in (("large", 1 << 20, 1), ("small", 1, 6)):
        table, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        query = jobs.ingest_feed_files(spark, str(landing), table, checkpoint, max_bytes_per_trigger=limit)
        assert len([p for p in query.recentProgress if p.numInputRows]) == batches
        assert spark.read.parquet(table).where("status = 'good'").count() == 6


def test_new_deliveries_are_shuffled_once(spark, tmp_path, written_plans):
    write = jobs.append_new_deliveries(str(tmp_path))
    write(made_up_reports(spark, 0, 100), 0)
    written_plans.clear()
    write(made_up_reports(spark, 50, 150), 1)
    assert [steps(plan, "Exchange") for plan in written_plans] == [1]
    stored = jobs.read_raw_table(spark, str(tmp_path))
    assert sorted(r["source_seq"] for r in stored.collect()) == list(range(150))


def test_reports_are_shuffled_and_read_once_to_refresh_the_cube(spark, tmp_path, written_plans):
    log = cube_refresh.cube_log(spark, str(tmp_path))
    cube_refresh.refresh_cells(log, made_up_reports(spark, 0, 100), 0)
    # The new current reports come from the batch, the cells' changes from one pass over what was stored of them.
    assert [(steps(plan, "Exchange"), steps(plan, "FileScan")) for plan in written_plans] == [(1, 0), (1, 1)]
    written_plans.clear()
    cube_refresh.refresh_cells(log, made_up_reports(spark, 90, 150), 1)
    assert [(steps(plan, "Exchange"), steps(plan, "FileScan")) for plan in written_plans] == [(1, 1), (1, 1)]
    assert sum(r["accident_count"] for r in cube_refresh.read_cube_cells(spark, str(tmp_path)).collect()) == 40


def test_current_reports_shuffle_a_batch_once(spark, tmp_path, written_plans):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    # Made-up deliveries: copies within a batch and in a later one, one without an accident, one without a time of arrival.
    odd = [(accident, START, None, None, None, None, None, None, None, seq, None, None) for accident, seq in ((None, 900), ("ACC-1", 901))]
    for reports in (made_up_reports(spark, 0, 100), made_up_reports(spark, 50, 100).union(spark.createDataFrame(odd, REPORT_SCHEMA))):
        reports.coalesce(1).write.mode("append").parquet(landing)
        written_plans.clear()
        jobs.upsert_current_stream(spark, landing, table, checkpoint)
        assert [steps(plan, "Exchange") for plan in written_plans] == [1, 0]
    found = {r["accident_id"]: (r["source_seq"], r["version_count"]) for r in jobs.read_current_stream(spark, table).collect()}
    numbers = {f"ACC-{i}": range(i, 100, 40) for i in range(40)}
    assert found == {accident: (seqs[-1], len(seqs) + (accident == "ACC-1")) for accident, seqs in numbers.items()}
