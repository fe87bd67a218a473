"""Find the row pairs that differ the most, pruning the rows of skewed keys before the join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from twinledger.functions.digests import row_digest
from twinledger.functions.sql import array_of, count_true, named_columns, quote
from twinledger.operators.frames import get_top_rows
from twinledger.operators.pairing import (
    TablePair,
    changed,
    new,
    old,
    versions_of,
    build_weighted_pairs,
)
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.sources.store import materialize

# Rows per key and side to join in the trial pass. Up to this limit, Spark applies the top-N filter before the shuffle.
TRIAL_ROWS = 1_000
# Column range rows are wide (several statistics per column), so their broadcast limit is lower than for narrow rows.
_MAX_BROADCAST_OUTLINES = 10_000

ColumnResolver = Callable[[str], str]


def find_top_diff_candidates(
    table_pair: TablePair, columns: Sequence[str], amounts: Sequence[str], count: int
) -> DataFrame:
    """Return candidate pairs (keys, `score` and the weight `pairs`) that include each key's `count` highest scores.

    A score is an array, compared lexicographically: the number of `columns` that differ, then the absolute
    difference in each of the integer `amounts` (0 if either side is null).

    For skewed keys, each row gets an upper bound on its score from the other side's min and max values. The rows
    with the highest bounds are joined in a trial pass; the rest are pruned unless their bound exceeds the trial's
    `count`-th highest score. The result is exact; loose bounds only make pruning less effective.
    """
    abs_diffs = (
        f"coalesce(abs({new(amount)} - {old(amount)}), 0)" for amount in amounts
    )
    score_exprs = [
        *table_pair.key_columns,
        f"{array_of([count_true(map(changed, columns)), *abs_diffs])} AS score",
    ]
    pairs_df = table_pair.ordinary_pairs(columns, columns).selectExpr(
        *score_exprs, "1L AS pairs"
    )
    if not table_pair.has_crowded_keys:
        return pairs_df

    keys = table_pair.keys
    old_df, new_df = (
        materialize(versions_of(df)) for df in table_pair.crowded_rows(columns, columns)
    )
    bounded_dfs = [
        _add_score_bounds(
            old_df,
            old,
            _compute_column_ranges(new_df, new, keys, columns),
            keys,
            columns,
            amounts,
        ),
        _add_score_bounds(
            new_df,
            new,
            _compute_column_ranges(old_df, old, keys, columns),
            keys,
            columns,
            amounts,
        ),
    ]
    trial_dfs = [
        materialize(get_top_rows(df, max(TRIAL_ROWS, count), "_bound DESC, _lot", keys))
        for df in bounded_dfs
    ]
    trial_pairs_df = build_weighted_pairs(
        *(df.drop("place", "_bound", "_lot") for df in trial_dfs), keys
    )
    top_scores_df = get_top_rows(
        trial_pairs_df.selectExpr(*score_exprs), count, "score DESC", keys
    )
    thresholds_df = materialize(
        top_scores_df.groupBy(*table_pair.key_columns).agg(
            *named_columns(_threshold="min(score)")
        )
    )

    def select_candidates(rows: DataFrame, trial_df: DataFrame) -> DataFrame:
        above_threshold_df = (
            broadcast_or_salted_join(rows, thresholds_df, keys)
            .where("_bound > _threshold")
            .drop("_threshold")
        )
        return (
            above_threshold_df.unionByName(trial_df.drop("place"))
            .drop("_bound", "_lot")
            .distinct()
        )

    return pairs_df.unionByName(
        build_weighted_pairs(
            *map(select_candidates, bounded_dfs, trial_dfs), keys
        ).selectExpr(*score_exprs, "pairs")
    )


def _compute_column_ranges(
    rows: DataFrame, side: ColumnResolver, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's min, max and has-null flag per key."""
    agg_exprs = {}
    for index, value in enumerate(map(side, columns)):
        agg_exprs |= {
            f"_min_{index}": f"min({value})",
            f"_max_{index}": f"max({value})",
        }
        agg_exprs[f"_null_{index}"] = f"some({value} IS NULL)"
    return materialize(rows.groupBy(*map(quote, keys)).agg(*named_columns(**agg_exprs)))


def _add_score_bounds(
    rows: DataFrame,
    side: ColumnResolver,
    ranges_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add `_bound`, the score if every column had its largest possible difference, and `_lot`, a deterministic tiebreaker."""
    may_differ, max_diffs = [], {}
    for index, column in enumerate(columns):
        value = side(column)
        min_column = f"_min_{index}"
        max_column = f"_max_{index}"
        has_mismatch = (
            f"_null_{index} OR {value} <> {min_column} OR {value} <> {max_column}"
        )
        may_differ.append(
            f"if({value} IS NULL, {min_column} IS NOT NULL, {has_mismatch})"
        )
        max_diffs[column] = (
            f"coalesce(greatest(abs({value} - {min_column}), abs({value} - {max_column})), 0)"
        )
    upper_bound = array_of(
        [count_true(may_differ), *(max_diffs[amount] for amount in amounts)]
    )
    joined_df = broadcast_or_salted_join(
        rows, ranges_df, keys, max_broadcast_rows=_MAX_BROADCAST_OUTLINES
    )
    ranking_columns = named_columns(
        _bound=upper_bound, _lot=row_digest(map(side, columns))
    )
    return materialize(joined_df.select(*map(quote, rows.columns), *ranking_columns))
