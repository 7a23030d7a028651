"""Helpers for comparing query results with each other and with reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from launchcurve.queries import load_sql


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    result_df: DataFrame, sql_name: str, data_dir: str | Path
) -> None:
    columns, rows = run_sql(load_sql(sql_name), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
