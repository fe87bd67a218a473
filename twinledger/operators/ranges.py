"""Count the pairs whose new value falls in a range derived from the old value, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinledger.functions.sql import quote
from twinledger.operators.distributions import add_running_totals
from twinledger.operators.frames import sum_by, union_all
from twinledger.sources.store import materialize


def value_histogram(
    old_cells_df: DataFrame, new_cells_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count `old_value` and `new_value` occurrences as `old_n` and `new_n` per group and `value`, including nulls."""
    side_dfs = (
        cells_df.selectExpr(
            *map(quote, group_columns), f"{side}_value AS value", f"1 AS {side}_n"
        )
        for side, cells_df in (("old", old_cells_df), ("new", new_cells_df))
    )
    return materialize(
        sum_by(union_all(side_dfs), [*group_columns, "value"], ["old_n", "new_n"])
    )


def count_pairs_in_range(
    histogram_df: DataFrame,
    group_columns: Sequence[str],
    value_expr: str,
    low: str,
    high: str,
) -> DataFrame:
    """Count, as `in_range` per group, the pairs whose new row's `value_expr` is between the old row's `low` and `high`.

    All three are integer expressions over a histogram with `old_n` and `new_n`; a null excludes the row on that
    side. An old row's match count is the number of new rows at or below `high`, minus those below `low`.
    """
    stack_expr = f"stack(3, {value_expr}, new_n, 0L, {high}, 0L, old_n, {low} - 1, 0L, -old_n) AS (_point, partners, probes)"
    points_df = histogram_df.selectExpr(*map(quote, group_columns), stack_expr).where(
        "_point IS NOT NULL AND partners + probes <> 0"
    )
    cumulative_df = add_running_totals(
        sum_by(points_df, [*group_columns, "_point"], ["partners", "probes"]),
        group_columns,
        "_point",
        ["partners"],
    )
    return sum_by(cumulative_df, group_columns, {"in_range": "probes * upto_partners"})
