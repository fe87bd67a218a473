"""Declarative data quality checks. All checks on the same target are evaluated in one pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.numbers import percent, to_wide_decimal
from twinledger.functions.sql import (
    explode_rows,
    case_value,
    matches_fully,
    count_true,
    json_object,
    literal,
    named_columns,
    is_out_of_range,
    quote,
    sum_or_zero,
)
from twinledger.operators.frames import create_literal_df, union_all

RESULT_COLUMNS = (
    "check_name",
    "category",
    "total_checked",
    "issues_found",
    "issue_pct",
    "passed",
)


@dataclass(frozen=True)
class CheckTarget:
    """The DataFrame that checks run against, built from the input data and optionally grouped by `per`."""

    build: Callable[[Any], DataFrame]
    per: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """A data quality rule.

    `issues` and `checked` are SQL predicates or counts, summed over the target's rows or groups, with null
    treated as 0. For a grouped target they must be aggregates, such as `min(sex) <> max(sex)`. The check
    passes if there are no issues or the issue rate is strictly below `tolerated_pct`. `details` defines
    additional aggregates over an ungrouped target to include in the result.
    """

    name: str
    category: str
    description: str
    subject: CheckTarget
    issues: str
    checked: str = "1"
    decimals: int = 4
    tolerated_pct: int = 0
    details: Mapping[str, str] = field(default_factory=dict)


def out_of_range(column: str, bounds: tuple[int, int]) -> str:
    """Build the `issues` expression for a range check. Also supports numbers stored as strings."""
    return is_out_of_range(f"try_cast({quote(column)} AS DOUBLE)", bounds)


def non_blank_count_expr(columns: Iterable[str]) -> str:
    """Build the `checked` expression for a format check: a row's count of non-null, non-blank values."""
    return count_true(f"trim({quote(column)}) <> ''" for column in columns)


def malformed_count_expr(columns: Iterable[str], pattern: str) -> str:
    """Build the `issues` expression for a format check.

    Counts a row's non-blank values that do not match `pattern`, ignoring leading and trailing spaces.
    """
    blank_or_valid_pattern = f" *+(?:{pattern})? *+"
    return count_true(
        f"NOT {matches_fully(quote(column), blank_or_valid_pattern)}"
        for column in columns
    )


def run_checks(spark: SparkSession, data: Any, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with `RESULT_COLUMNS`, `description`, `details` (JSON) and `error`.

    A check that cannot run, for example because of a missing column, is reported as failed with null
    counts and the reason in `error`. The remaining checks still run.
    """
    checks_by_target = defaultdict(list)
    for check in checks:
        checks_by_target[check.subject].append(check)
    results_df = union_all(
        df
        for group in checks_by_target.values()
        for df in _evaluate_with_error_handling(spark, data, group)
    )
    return results_df.select(*RESULT_COLUMNS, "description", "details", "error")


def _evaluate_with_error_handling(
    spark: SparkSession, data: Any, checks: Sequence[Check]
) -> list[DataFrame]:
    try:
        return [_evaluate_checks(data, checks)]
    except AnalysisException as error:
        if len(checks) > 1:
            return [
                df
                for check in checks
                for df in _evaluate_with_error_handling(spark, data, [check])
            ]
        return [_build_error_result(spark, checks[0], str(error).partition("\n")[0])]


def _build_error_result(spark: SparkSession, check: Check, error: str) -> DataFrame:
    schema_ddl = "check_name string, category string, description string, details string, error string"
    failure_columns = named_columns(
        total_checked="bigint(NULL)",
        issues_found="bigint(NULL)",
        issue_pct="double(NULL)",
        passed="false",
    )
    row = (check.name, check.category, check.description, "{}", error)
    return create_literal_df(spark, schema_ddl, [row]).select("*", *failure_columns)


def _aggregate_check_counts(data: Any, checks: Sequence[Check]) -> DataFrame:
    """Aggregate checks that share a target into one row, with `checked_<i>`, `issues_<i>` and `details_<i>` for check i."""
    count_exprs, detail_exprs = {}, {}
    for index, check in enumerate(checks):
        count_exprs[f"checked_{index}"] = f"bigint({check.checked})"
        count_exprs[f"issues_{index}"] = f"bigint({check.issues})"
        detail_exprs[f"details_{index}"] = json_object(check.details)
    target = checks[0].subject
    df = target.build(data)
    if target.per:
        df = df.groupBy(*target.per).agg(*named_columns(**count_exprs))
        count_exprs = {name: name for name in count_exprs}
    return df.agg(
        *named_columns(
            **{name: sum_or_zero(expr) for name, expr in count_exprs.items()},
            **detail_exprs,
        )
    )


def _evaluate_checks(data: Any, checks: Sequence[Check]) -> DataFrame:
    unpivot_expr = explode_rows(
        {
            "check_name": literal(check.name),
            "category": literal(check.category),
            "description": literal(check.description),
            "total_checked": f"checked_{index}",
            "issues_found": f"issues_{index}",
            "details": f"details_{index}",
            "decimals": literal(check.decimals),
            "tolerated_pct": literal(check.tolerated_pct),
        }
        for index, check in enumerate(checks)
    )
    pct_exprs = {
        check.decimals: percent("issues_found", "total_checked", check.decimals)
        for check in checks
    }
    outcome_columns = named_columns(
        issue_pct=case_value("decimals", pct_exprs),
        passed=f"issues_found = 0 OR {to_wide_decimal('issues_found')} * 100 < total_checked * tolerated_pct",
        error="string(NULL)",
    )
    return (
        _aggregate_check_counts(data, checks)
        .selectExpr(unpivot_expr)
        .select("*", *outcome_columns)
    )
