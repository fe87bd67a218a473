"""Compare two tables at the schema, row, field, aggregate and cell level."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinledger.functions.numbers import (
    MONEY_TYPE,
    cents,
    dollars,
    percent,
    exact_product,
    rounded_ratio,
    to_wide_decimal,
)
from twinledger.functions.sql import (
    array_of,
    explode_rows,
    json_object,
    literal,
    named_columns,
    literal_at,
    quote,
    sum_or_zero,
)
from twinledger.operators.frames import create_literal_df, sum_by, union_all
from twinledger.operators.matching import count_matches_by_key
from twinledger.operators.pairing import TablePair, build_cell_pairs
from twinledger.operators.skew import repeat_rows
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs

CHECK_RESULT_SCHEMA = "category string, position int, check_name string, metric_value double, description string, details string"
DIFF_SCHEMA = "column_name string, old_ordinal int, new_ordinal int, old_type string, new_type string, status string"
# Check name -> (column status to count, description).
SCHEMA_CHECKS = {
    "missing_columns_in_new": (
        "missing_in_new",
        "Columns of the old table that the new one lacks",
    ),
    "extra_columns_in_new": ("extra_in_new", "Columns that only the new table has"),
    "type_mismatches": (
        "type_mismatch",
        "Columns whose type differs between the tables",
    ),
}


class ColumnCheckSpec(NamedTuple):
    """The name prefix, description and reported metrics for a category of per-column checks."""

    category: str
    prefix: str
    description: str
    metric: str
    details: tuple[str, ...]

    def run(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        shared_columns: set[str],
        compute_metrics: Callable[[list[str]], DataFrame],
    ) -> Iterator[DataFrame]:
        """Compute metrics for the requested columns present in both tables, and report the rest with a null metric."""
        present_columns = [column for column in columns if column in shared_columns]
        missing_columns = [column for column in columns if column not in shared_columns]
        if present_columns:
            yield self._as_checks(
                compute_metrics(present_columns),
                self.metric,
                {name: name for name in self.details},
            )
        if missing_columns:
            missing_df = create_literal_df(
                spark,
                "position int, column_name string",
                enumerate(missing_columns, len(present_columns)),
            )
            yield self._as_checks(missing_df, "NULL", {"error": "'not in both tables'"})

    def _as_checks(
        self, metrics_df: DataFrame, metric: str, details: dict[str, str]
    ) -> DataFrame:
        return metrics_df.select(
            *named_columns(
                category=literal(self.category),
                position="position",
                check_name=f"concat({literal(self.prefix)}, lower(column_name))",
                metric_value=f"double({metric})",
                description=f"concat({literal(self.description)}, ' ', column_name)",
                details=json_object(details),
            )
        )


FIELD_CHECKS = ColumnCheckSpec(
    category="field_level",
    prefix="field_mismatch_",
    description="Matched records that differ in",
    metric="mismatches",
    details=("matched_rows", "mismatches", "mismatch_pct"),
)
AMOUNT_CHECKS = ColumnCheckSpec(
    category="aggregate",
    prefix="aggregate_divergence_",
    description="Distance between the old and the new total of",
    metric="abs_sum_diff",
    details=(
        "old_sum",
        "new_sum",
        "abs_sum_diff",
        "old_avg",
        "new_avg",
        "abs_avg_diff",
    ),
)


class ColumnDiff(NamedTuple):
    """The schema diff for one column. Ordinals are 1-based, or None where the column is missing."""

    column_name: str
    old_ordinal: int | None
    new_ordinal: int | None
    old_type: str | None
    new_type: str | None
    status: str


def diff_schemas(old_schema: StructType, new_schema: StructType) -> list[ColumnDiff]:
    """Return a diff for every column in either schema. A column that only changed position has status 'same'."""
    old_columns, new_columns = (
        {
            field.name: (ordinal, field.dataType.simpleString())
            for ordinal, field in enumerate(schema, 1)
        }
        for schema in (old_schema, new_schema)
    )
    diffs = []
    for name in old_columns | new_columns:
        old_ordinal, old_type = old_columns.get(name, (None, None))
        new_ordinal, new_type = new_columns.get(name, (None, None))
        if old_type and new_type:
            status = "same" if old_type == new_type else "type_mismatch"
        else:
            status = "missing_in_new" if old_type else "extra_in_new"
        diffs.append(
            ColumnDiff(name, old_ordinal, new_ordinal, old_type, new_type, status)
        )
    return diffs


def mismatch_counts(diff_counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the matched row count, mismatch count and mismatch percentage per column, indexed by `position`."""
    totals_df = sum_by(
        diff_counts_df, [], ["pairs", *(f"diff_{column}" for column in columns)]
    )
    counts_expr = array_of(quote(f"diff_{column}") for column in columns)
    return totals_df.selectExpr(
        "pairs", f"posexplode({counts_expr}) AS (position, mismatches)"
    ).selectExpr(
        "position",
        f"{literal_at(columns, 'position')} AS column_name",
        "pairs AS matched_rows",
        "mismatches",
        f"{percent('mismatches', 'pairs', 2)} AS mismatch_pct",
    )


def amount_divergence(pairing: TablePair, amounts: Sequence[str]) -> DataFrame:
    """Return both tables' sums and means over all rows, and their differences, per amount column indexed by `position`."""
    sums_expr = array_of(sum_or_zero(cents(quote(column))) for column in amounts)
    counts_expr = array_of(f"count({quote(column)})" for column in amounts)
    totals_df = union_all(
        df.selectExpr(f"{sums_expr} AS sums", f"{counts_expr} AS counts")
        .selectExpr(f"posexplode(sums) AS (position, {side}_cents)", "counts")
        .selectExpr(
            "position", f"{side}_cents", f"greatest(counts[position], 1) AS {side}_n"
        )
        for side, df in (("old", pairing.old), ("new", pairing.new))
    )
    mean_diff_numerator = f"abs({exact_product('new_cents', 'old_n')} - {exact_product('old_cents', 'new_n')})"
    return sum_by(
        totals_df, ["position"], ["old_cents", "old_n", "new_cents", "new_n"]
    ).select(
        "position",
        *named_columns(
            column_name=literal_at(amounts, "position"),
            old_sum=dollars("old_cents"),
            new_sum=dollars("new_cents"),
            sum_diff=dollars("new_cents - old_cents"),
            abs_sum_diff=dollars("abs(new_cents - old_cents)"),
            old_avg=rounded_ratio(to_wide_decimal("old_cents"), "old_n * 100", 2),
            new_avg=rounded_ratio(to_wide_decimal("new_cents"), "new_n * 100", 2),
            abs_avg_diff=rounded_ratio(
                mean_diff_numerator, f"{exact_product('old_n', 'new_n')} * 100", 2
            ),
        ),
    )


def find_changed_cells(
    pairing: TablePair, columns: Sequence[str], amounts: Collection[str] = ()
) -> DataFrame:
    """Return one row per matched pair and changed column: the keys, `column_name`, `old_value` and `new_value`.

    Columns of the same type are shuffled as one array. Values are cast to strings only for pairs that changed.
    """
    column_types = dict(pairing.old.dtypes)
    columns_by_type = defaultdict(list)
    for column in columns:
        columns_by_type[
            MONEY_TYPE if column in amounts else column_types[column]
        ].append(column)

    def normalize_value(column: str) -> str:
        # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
        return (
            f"{quote(column)} + 0"
            if column_types[column] in ("double", "float")
            else quote(column)
        )

    def to_string_array(*arrays: str) -> str:
        casts = (
            f"CAST(CAST({array} AS ARRAY<{data_type}>) AS ARRAY<STRING>)"
            for array, data_type in zip(arrays, columns_by_type)
        )
        return f"concat({', '.join(casts)})"

    array_exprs = {
        f"_family_{index}": array_of(map(normalize_value, group))
        for index, group in enumerate(columns_by_type.values())
    }
    name_expr = literal_at(
        (column for group in columns_by_type.values() for column in group), "position"
    )
    cells_df = build_cell_pairs(
        pairing.derive(**array_exprs),
        list(array_exprs),
        to_string_array,
        skip_unchanged=True,
    )
    cells_df = cells_df.selectExpr(
        *pairing.key_columns,
        f"{name_expr} AS column_name",
        "old_value",
        "new_value",
        "pairs",
    )
    return repeat_rows(cells_df, "pairs")


def comparison_checks(
    pairing: TablePair,
    schema_diffs: Sequence[ColumnDiff],
    compared_columns: Sequence[str],
    amounts: Sequence[str],
    diff_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Run all schema, row, field and aggregate checks on a table pair. The result follows `CHECK_RESULT_SCHEMA`.

    `position` orders the checks within a category and `details` is JSON. All field checks share one join, which
    is skipped if `diff_counts_df` is provided. A check on a column missing from either table has a null metric.
    """
    spark = pairing.old.sparkSession
    shared_columns = set(pairing.shared_columns)

    def count_mismatches(columns: Sequence[str]) -> DataFrame:
        return mismatch_counts(
            (
                aggregate_pair_diffs(pairing, per_column_differences(columns))
                if diff_counts_df is None
                else diff_counts_df
            ),
            columns,
        )

    return union_all(
        [
            _run_schema_checks(spark, schema_diffs),
            _run_row_checks(pairing),
            *FIELD_CHECKS.run(
                spark, compared_columns, shared_columns, count_mismatches
            ),
            *AMOUNT_CHECKS.run(
                spark, amounts, shared_columns, partial(amount_divergence, pairing)
            ),
        ]
    )


def _run_schema_checks(spark: SparkSession, diffs: Sequence[ColumnDiff]) -> DataFrame:
    rows = []
    for position, (name, (status, description)) in enumerate(SCHEMA_CHECKS.items()):
        matching_diffs = [diff for diff in sorted(diffs) if diff.status == status]
        column_types = {
            diff.column_name: {"old_type": diff.old_type, "new_type": diff.new_type}
            for diff in matching_diffs
        }
        rows.append(
            (
                "schema",
                position,
                name,
                len(matching_diffs),
                description,
                json.dumps(column_types),
            )
        )
    return create_literal_df(spark, CHECK_RESULT_SCHEMA, rows)


def _run_row_checks(pairing: TablePair) -> DataFrame:
    """Compare row counts and count missing and extra keys.

    Keys are counted by the first key column, so an entity that spans multiple years counts once.
    """
    count_columns = ["old_rows", "new_rows", "old_only", "new_only"]
    entity_counts_df = count_matches_by_key(pairing)
    if len(pairing.keys) > 1:
        entity_counts_df = sum_by(entity_counts_df, pairing.keys[:1], count_columns)
    key_not_null = f"{pairing.key_columns[0]} IS NOT NULL"
    totals_df = entity_counts_df.agg(
        *named_columns(
            missing=f"count_if(old_only > 0 AND {key_not_null})",
            extra=f"count_if(new_only > 0 AND {key_not_null})",
        ),
        *named_columns(**{name: sum_or_zero(name) for name in count_columns}),
    )
    checks = (
        (
            "row_count_difference",
            "Distance between the numbers of rows",
            "abs(new_rows - old_rows)",
            count_columns[:2],
        ),
        (
            "keys_missing_in_new",
            f"Values of {pairing.keys[0]} on old rows without a new partner",
            "missing",
            [],
        ),
        (
            "keys_extra_in_new",
            f"Values of {pairing.keys[0]} on new rows without an old partner",
            "extra",
            [],
        ),
    )
    return totals_df.selectExpr(
        explode_rows(
            {
                "category": "'row_level'",
                "position": str(position),
                "check_name": literal(name),
                "metric_value": f"double({metric})",
                "description": literal(description),
                "details": json_object({detail: detail for detail in details}),
            }
            for position, (name, description, metric, details) in enumerate(checks)
        )
    )
