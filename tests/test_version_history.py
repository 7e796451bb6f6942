"""The report history is the same for any increments, and for accidents with any number of deliveries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from stellate.plans.version_history import REPORT_VERSION_HISTORY_SQL, load_history
from stellate.schema import REPORT_SCHEMA
from tests.conftest import norm, rows_of, same_rows, steps

START = datetime(2024, 5, 1)


def made_up_reports() -> list[tuple]:
    """One accident with half of all deliveries; contents change, return and stay; some arrive together."""
    rng = random.Random(8)
    rows = []
    for seq in range(400):
        accident = "ACC-1" if seq % 2 else f"ACC-{rng.randint(2, 60)}"
        arrived = START + timedelta(hours=seq // 3)
        city = rng.choice(["A", "A", "A", None, "B"])
        rows.append((accident, START, city, "Tunnel", None, "Minor", rng.choice([1.0, None]), 0, 1, seq, arrived, f"text {seq}"))
    return rows + rows[50:60]


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(made_up_reports(), REPORT_SCHEMA).write.mode("overwrite").parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accident_reports AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(REPORT_VERSION_HISTORY_SQL).fetchall()]


@pytest.mark.parametrize("crowded", [100_000, 5])
@pytest.mark.parametrize("cuts", [[], [20.0], [1, 47.5, 48, 90, 500]])
def test_any_increments_give_the_same_history(spark, tmp_path, expected, cuts, crowded):
    reports = spark.createDataFrame(made_up_reports(), REPORT_SCHEMA)
    history = load_history(reports, str(tmp_path / "history"), [START + timedelta(hours=c) for c in cuts], crowded)
    assert same_rows(rows_of(history.table()), expected)


def test_a_stopped_or_repeated_increment_changes_nothing(spark, tmp_path, expected, monkeypatch):
    from stellate.operators import history as module

    reports, target = spark.createDataFrame(made_up_reports(), REPORT_SCHEMA), str(tmp_path / "history")
    cut = [START + timedelta(hours=40)]
    publish = module.publish_state

    def fails(spark, path, number, state):
        if number == 1:
            raise RuntimeError("stopped before the increment became valid")
        publish(spark, path, number, state)

    monkeypatch.setattr(module, "publish_state", fails)
    with pytest.raises(RuntimeError):
        load_history(reports, target, cut)
    monkeypatch.undo()
    for _ in range(2):
        assert same_rows(rows_of(load_history(reports, target, cut).table()), expected)


def test_an_increment_is_shuffled_once(spark, tmp_path, written_plans):
    load_history(spark.createDataFrame(made_up_reports(), REPORT_SCHEMA), str(tmp_path / "history"), [])
    assert sum(steps(plan, "Exchange") for plan in written_plans) == 1


@pytest.mark.parametrize("crowded", [100_000, 2])
def test_odd_deliveries(spark, tmp_path, crowded):
    """Made-up deliveries: one number with two contents, each sent three times, and reports without an accident."""
    row = lambda accident, city, seq: (accident, START, city, None, None, None, None, None, None, seq, START + timedelta(hours=seq), None)
    rows = [row("ACC-1", "A", 1), row("ACC-1", "B", 1)] * 3 + [row(None, "A", 2), row(None, "B", 3), row(None, "C", 30)]
    history = load_history(spark.createDataFrame(rows, REPORT_SCHEMA), str(tmp_path / "history"), [START + timedelta(hours=20)], crowded)
    found = [(r["accident_id"], r["version_no"], r["is_current"]) for r in history.table().collect()]
    # Reports without an accident are no later versions of one another's in earlier increments.
    assert same_rows(found, [("ACC-1", 1, 0), ("ACC-1", 2, 1), (None, 1, 0), (None, 2, 1)])
