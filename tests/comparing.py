"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Unrounded ratios and means may differ by floating-point error. All other doubles must match exactly.
UNROUNDED_COLUMNS = {
    "avg_changed_ratio",
    "expected_share",
    "mean_signed_gap",
    "mean_value",
    "measured",
    "share_ratio",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and load each Parquet file in the directory as a table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE TABLE {path.stem} AS FROM read_parquet(?)", [str(path)]
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    relation = connection.cursor().sql(query)
    assert result_df.columns == relation.columns
    actual = collect_sorted_rows(result_df)
    expected = _sort_rows(relation.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for column, left, right in zip(result_df.columns, actual_row, expected_row):
            is_close = (
                column in UNROUNDED_COLUMNS
                and left
                and right
                and math.isclose(left, right, rel_tol=1e-11)
            )
            assert (
                left == right or is_close
            ), f"{column} differs: {actual_row} instead of {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
