"""Helpers for order-insensitive comparison of results with expected rows or DuckDB queries."""

from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfline.sources.schema import TABLES
from tests.support.tables import collect_rows


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that columns and values match, ignoring row order and allowing a float tolerance."""

    def sort_key(row: dict) -> list[str]:
        return [str(row[name]) for name, dtype in dtypes if dtype != "double"]

    dtypes = actual_df.dtypes
    actual_rows = sorted(collect_rows(actual_df), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: (
                pytest.approx(value, rel=1e-7, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[dict]:
    """Project each row onto the given columns, filling missing ones with None."""
    return [{name: row.get(name) for name in columns} for row in rows]
