"""The streamed aggregate equals one over all reports, whatever the batches and however often they come."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from stellate.operators import batch_log
from stellate.schema import REPORT_SCHEMA
from stellate.streaming import cube_refresh as cr
from stellate.streaming.jobs import current_log, read_current_stream, upsert_current_stream
from tests.conftest import rows_of, same_rows

START = datetime(2024, 5, 3, 21)


def made_up_reports() -> list[tuple]:
    rng = random.Random(9)
    return [
        (
            f"ACC-{rng.randint(1, 60)}", START + timedelta(hours=rng.randint(0, 60)), rng.choice(["A", "B", None]), "Tunnel",
            rng.choice(["Fog", None]), "Minor", rng.choice([1.5, 2.1, None]), rng.randint(0, 1), rng.choice([1, None]), seq,
            START + timedelta(hours=seq // 2), None,
        )
        for seq in range(240)
    ]


def expected(reports: list[tuple]) -> list[tuple]:
    latest: dict[str, tuple] = {}
    for r in reports:
        if r[0] not in latest or (r[10], r[9]) > (latest[r[0]][10], latest[r[0]][9]):
            latest[r[0]] = r
    cells: dict[tuple, list] = {}
    for r in latest.values():
        key = (r[1].year, r[1].month, r[7], int(r[1].weekday() > 4), r[2], r[3], r[5], r[4])
        cells.setdefault(key, []).append((r[6], r[8]))
    total = lambda values: sum(values) if values else None
    return [
        (*key, len(rows), None if (t := total([round(d * 10) for d, _ in rows if d is not None])) is None else t / 10,
         total([v for _, v in rows if v is not None]))
        for key, rows in cells.items()
    ]


@pytest.fixture
def batches(spark):
    """Batches that arrive out of order, the last of them empty."""
    rows = made_up_reports()
    parts = [rows[0:80], rows[160:240], rows[60:170], []]
    return [spark.createDataFrame(p, REPORT_SCHEMA) for p in parts], expected(rows)


def test_corrections_move_between_cells_and_replays_change_nothing(spark, tmp_path, batches):
    log = batch_log.BatchLog(spark, str(tmp_path), {"cells": cr._summed, "current": cr.current_reports}, fold_after=2)
    for number, batch in enumerate(batches[0]):
        cr.refresh_cells(log, batch, number)
        cr.refresh_cells(log, batch, number)
    assert same_rows(rows_of(cr.read_cube_cells(spark, str(tmp_path))), batches[1])


def test_a_stop_before_publication_and_a_replay_give_the_same_cells(spark, tmp_path, batches, monkeypatch):
    log = cr.cube_log(spark, str(tmp_path))
    cr.refresh_cells(log, batches[0][0], 0)
    before = rows_of(cr.read_cube_cells(spark, str(tmp_path)))

    def stopped(*_):
        raise RuntimeError("stopped between write and publication")

    monkeypatch.setattr(batch_log, "publish_state", stopped)
    with pytest.raises(RuntimeError):
        cr.refresh_cells(log, batches[0][1], 1)
    monkeypatch.undo()
    assert same_rows(rows_of(cr.read_cube_cells(spark, str(tmp_path))), before)
    for number in (1, 2):
        cr.refresh_cells(log, batches[0][number], number)
    assert same_rows(rows_of(cr.read_cube_cells(spark, str(tmp_path))), batches[1])


def test_streams_resume_from_their_checkpoint(spark, tmp_path):
    rows = made_up_reports()
    landing, cube, current = (str(tmp_path / n) for n in ("landing", "cube", "current"))
    for part in (rows[:100], rows[90:]):
        spark.createDataFrame(part, REPORT_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        cr.refresh_cube_stream(spark, landing, cube, str(tmp_path / "c1"), max_files_per_trigger=2)
        upsert_current_stream(spark, landing, current, str(tmp_path / "c2"), max_files_per_trigger=1, fold_after=2)
    assert same_rows(rows_of(cr.read_cube_cells(spark, cube)), expected(rows))
    found = {r["accident_id"]: (r["source_seq"], r["version_count"]) for r in read_current_stream(spark, current).collect()}
    assert found == {a: (max(r[9] for r in rows if r[0] == a), sum(r[0] == a for r in rows)) for a in {r[0] for r in rows}}
    assert current_log(spark, current).last_batch() == 5


def test_reports_without_an_accident_or_a_time(spark, tmp_path):
    """Reports without an accident count as one accident; nulls are members of the cells that a correction moves between."""
    log = cr.cube_log(spark, str(tmp_path))
    row = lambda accident, at, city, seq: (accident, at, city, None, None, None, 1.5, None, None, seq, START + timedelta(hours=seq), None)
    first = [row(None, None, "A", 1), row(None, None, None, 2), row("ACC-1", START, None, 3)]
    second = [row("ACC-1", None, None, 4), row(None, None, "A", 5), row(None, None, "A", 5)]
    for number, rows in enumerate((first, second)):
        cr.refresh_cells(log, spark.createDataFrame(rows, REPORT_SCHEMA), number)
    found = cr.read_cube_cells(spark, str(tmp_path)).select("year", "city", "accident_count", "duration_sum", "vehicles_sum")
    assert same_rows(rows_of(found), [(None, None, 1, 1.5, None), (None, "A", 1, 1.5, None)])
