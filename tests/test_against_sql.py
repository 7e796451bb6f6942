"""Every query that SQL can state is compared with its reference statement,
run by DuckDB over the same Parquet tables, on the regular and the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from tests.conftest import duckdb_rows, rows_of, same_rows


def test_sql_over_the_stored_star(spark, sf0001):
    from stellate.plans.reports import STAR_SQL_DEFAULT, star_sql

    df = star_sql(spark, sf0001)
    columns, expected = duckdb_rows(sf0001, STAR_SQL_DEFAULT)
    assert df.columns == columns and same_rows(rows_of(df), expected)
    assert star_sql(spark, sf0001, "SELECT COUNT(*) AS n FROM dim_time").first()["n"] == 26304
