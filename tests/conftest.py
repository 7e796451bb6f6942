"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from stellate.session import DEFAULT_CONF

TABLES = [
    "accident_reports",
    "feed_lines",
    "fact_accident",
    "dim_time",
    "dim_location",
    "dim_accident_type",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("stellate-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """The plans of all tables written as Parquet during the test, where no table is small enough to broadcast."""
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def steps(plan: str, name: str) -> int:
    """How often a plan has the operator ``name``."""
    return sum(line.lstrip(" :+-*").startswith(f"{name} ") for line in plan.split("\n"))


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(norm(v) for v in r) for r in result.fetchall()]


def same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False) -> bool:
    if ordered:
        return got == expected
    return sorted(got, key=repr) == sorted(expected, key=repr)
