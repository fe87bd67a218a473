"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from twinledger.functions.sql import named_columns, quote, sum_or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add a typed null column for each field missing from the DataFrame."""
    existing_columns = set(df.columns)
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in existing_columns
    }
    return df.withColumns(null_columns) if null_columns else df


def sum_by(
    df: DataFrame, by: Sequence[str], columns: Iterable[str] | Mapping[str, str]
) -> DataFrame:
    """Sum the named columns, or a {name: expression} mapping, per group. Empty sums are 0 rather than null."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: quote(name) for name in columns}
    )
    return df.groupBy(*map(quote, by)).agg(
        *named_columns(**{name: sum_or_zero(expr) for name, expr in exprs.items()})
    )


def fill_missing_groups(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a row of zeros for each group in `groups_df` that is missing from the per-group counts or sums."""
    return sum_by(
        union_all([counts_df, groups_df]),
        groups_df.columns,
        [c for c in counts_df.columns if c not in groups_df.columns],
    )


def get_top_rows(
    df: DataFrame, top_n: int, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `top_n` rows of each group, sorted by `order_by`, with a 1-based rank in `place`.

    Spark applies the limit within each input partition before it shuffles, so a group of any size
    sends at most `top_n` rows per partition to the task that ranks it.
    """
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS place"
    )
    non_key_columns = [quote(name) for name in df.columns if name not in by]
    return ranked_df.where(f"place <= {top_n}").selectExpr(
        *map(quote, by), "place", *non_key_columns
    )


def get_top_weighted_rows(
    df: DataFrame, top_n: int, order_by: str, weight_column: str
) -> DataFrame:
    """Like `get_top_rows`, but each row represents `weight_column` duplicates, which get consecutive ranks."""
    top_df = get_top_rows(df, top_n, order_by).drop("place")
    exploded_df = top_df.selectExpr(
        "*", f"explode(sequence(1, least({weight_column}, {top_n}))) AS _copy"
    )
    return get_top_rows(exploded_df.drop("_copy", weight_column), top_n, order_by)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Their plans run in parallel, without a join."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.selectExpr(
        *(
            f"any_value({quote(name)}, true) AS {quote(name)}"
            for name in unioned_df.columns
        )
    )
