"""Lookups by any key skip most of the stored fact table."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stellate.plans.fact_lookup import LOOKUP_KEYS, look_up, store_for_lookups
from stellate.schema import FACT_COLUMNS, FACT_SCHEMA
from tests.conftest import rows_of, same_rows


def share_read(path: str, key: str, value: int) -> float:
    """Rows in row groups that may hold the value, as a share of all rows."""
    may, total = 0, 0
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = group.column(FACT_COLUMNS.index(key)).statistics
            total += group.num_rows
            may += group.num_rows * (stats.min <= value <= stats.max)
    return may / total


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """300,000 facts, a third of them at one location, laid out over 256 files."""
    path = str(tmp_path_factory.mktemp("lookups") / "fact")
    drawn = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    facts = spark.range(300_000).select(
        F.concat(F.lit("ACC-"), "id").alias("accident_id"),
        (F.lit(2024010100) + drawn(1, 28) * 100 + drawn(2, 24)).alias("time_id"),
        F.when(drawn(3, 3) == 0, 7).otherwise(drawn(4, 130) + 1).cast("long").alias("location_id"),
        (drawn(5, 24) + 1).alias("accident_type_id"),
        F.lit(1.5).alias("duration_minutes"),
        F.lit(1).alias("vehicles_involved"),
        F.lit(1).alias("accident_count"),
    )
    store_for_lookups(facts, path, partitions=256)
    return path, facts


@pytest.mark.parametrize("key,value", [("time_id", 2024011512), ("location_id", 101), ("accident_type_id", 3)])
def test_a_rare_value_leaves_most_of_the_table_unread(spark, stored, key, value):
    path, facts = stored
    assert share_read(path, key, value) < 0.4
    found = look_up(spark, path, key, value, value)
    assert f"GreaterThanOrEqual({key},{value})" in found._jdf.queryExecution().executedPlan().toString()
    assert same_rows(rows_of(found.drop("lookup_key")), rows_of(facts.where(F.col(key) == value)))


def test_empty_and_single_valued_tables(spark, tmp_path):
    row = ("ACC-1", 2024010100, 1, 1, None, None, 1)
    for i, rows in enumerate([[], [row] * 3]):
        store_for_lookups(spark.createDataFrame(rows, FACT_SCHEMA), str(tmp_path / str(i)))
        assert [look_up(spark, str(tmp_path / str(i)), key, 0, 1 << 40).count() for key in LOOKUP_KEYS] == [len(rows)] * 3
