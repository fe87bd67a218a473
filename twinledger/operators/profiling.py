"""Column profiling for wide tables.

A distinct count per column would make Spark replicate every row once per column. Instead, columns of
the same type are unpivoted and counted by value, which scans each column once and partially aggregates
before the shuffle. All statistics are then derived from those counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, NumericType

from twinledger.functions.numbers import format_money, percent
from twinledger.functions.sql import (
    array_of,
    case_when,
    literal,
    named_columns,
    literal_at,
    quote,
)
from twinledger.operators.frames import create_literal_df, get_top_rows, union_all

COLUMN_KEY = ["table_name", "column_name"]
# Null percentages above which a column is flagged.
NULL_WARN_PCT = 50
NULL_FAIL_PCT = 80
# Theta sketches with 2^14 entries are exact up to that many distinct values, with a 0.8% standard error above it.
SKETCH_BITS = 14


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `value_text`, `number` (if numeric) and `row_count` per table, column and distinct non-null value.

    Doubles are treated as monetary amounts and formatted with two decimal places.
    """
    return union_all(
        cells_df.groupBy("position", "value")
        .count()
        .selectExpr(
            *label_exprs,
            f"{format_money('value') if isinstance(data_type, DoubleType) else 'string(value)'} AS value_text",
            f"double({'value' if isinstance(data_type, NumericType) else 'NULL'}) AS number",
            "count AS row_count",
        )
        for data_type, label_exprs, cells_df in _unpivot_by_type(tables)
    )


def profile_columns(tables: Mapping[str, DataFrame], counts_df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, min, max and mean from the tables' `value_counts`."""
    row_counts_df = union_all(
        df.agg(*named_columns(table_name=literal(name), row_count="count(*)"))
        for name, df in tables.items()
    )
    columns_df = _list_columns(tables).join(broadcast(row_counts_df), "table_name")
    severity = case_when(
        {"fail": f"null_pct > {NULL_FAIL_PCT}", "warn": f"null_pct > {NULL_WARN_PCT}"},
        "ok",
    )
    return columns_df.join(
        broadcast(_compute_column_stats(counts_df)), COLUMN_KEY, "left"
    ).selectExpr(
        *COLUMN_KEY,
        "ordinal",
        "data_type",
        "row_count",
        "row_count - coalesce(filled, 0) AS null_count",
        f"{percent('null_count', 'row_count', 2)} AS null_pct",
        "coalesce(distinct_count, 0) AS distinct_count",
        "min_value",
        "max_value",
        "mean_value",
        f"{severity} AS null_severity",
        "distinct_count <=> 1 AS is_constant",
    )


def summarize_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return each table's row count, column count and number of mostly null columns."""
    return profiles_df.groupBy("table_name").agg(
        *named_columns(
            row_count="max(row_count)",
            column_count="count(*)",
            high_null_columns="count_if(null_severity <> 'ok')",
        )
    )


def get_top_values(
    counts_df: DataFrame, top_n: int = 10, max_distinct: int = 30
) -> DataFrame:
    """Return the most frequent values in `value_counts` for each column with at most `max_distinct` distinct values."""
    # Reads the same shuffled counts as `profile_columns`, and sorts only low-cardinality columns.
    low_cardinality_df = (
        _compute_column_stats(counts_df)
        .where(f"distinct_count <= {max_distinct}")
        .select(*COLUMN_KEY)
    )
    candidates_df = counts_df.select(*COLUMN_KEY, "value_text", "row_count").join(
        broadcast(low_cardinality_df), COLUMN_KEY
    )
    return get_top_rows(candidates_df, top_n, "row_count DESC, value_text", COLUMN_KEY)


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, shuffling only sketches."""
    estimate_expr = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64(value), {SKETCH_BITS}))"
    )
    estimate_dfs = [
        cells_df.groupBy("position")
        .agg(*named_columns(non_null_count="count(*)", approx_distinct=estimate_expr))
        .selectExpr(*label_exprs, "non_null_count", "approx_distinct")
        for _, label_exprs, cells_df in _unpivot_by_type(tables)
    ]
    return (
        _list_columns(tables)
        .select(*COLUMN_KEY)
        .join(broadcast(union_all(estimate_dfs)), COLUMN_KEY, "left")
        .fillna(0)
    )


def _compute_column_stats(counts_df: DataFrame) -> DataFrame:
    """Return one row of statistics per column with non-null values, so the size is bounded by the column count."""
    return counts_df.groupBy(*COLUMN_KEY).agg(
        *named_columns(
            filled="sum(row_count)",
            distinct_count="count_if(row_count > 0)",
            min_value="min(number)",
            max_value="max(number)",
            mean_value="sum(number * row_count) / sum(row_count)",
        )
    )


def _list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [
        (name, column, ordinal, data_type)
        for name, df in tables.items()
        for ordinal, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_literal_df(
        spark,
        "table_name string, column_name string, ordinal int, data_type string",
        rows,
    )


def _unpivot_by_type(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[DataType, list[str], DataFrame]]:
    """For each table and type, yield the type, table/column name expressions and non-null cells (`position`, `value`)."""
    for name, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.schema:
            columns_by_type[
                (
                    LongType()
                    if isinstance(field.dataType, IntegralType)
                    else field.dataType
                )
            ].append(field.name)
        for data_type, columns in columns_by_type.items():
            label_exprs = [
                f"{literal(name)} AS table_name",
                f"{literal_at(columns, 'position')} AS column_name",
            ]
            cells_df = df.selectExpr(
                f"posexplode({array_of(map(quote, columns))}) AS (position, value)"
            )
            yield data_type, label_exprs, cells_df.where("value IS NOT NULL")
