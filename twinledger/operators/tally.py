"""Exact counts and sums over all row pairs, in time linear in the row count regardless of key skew.

Row pairs are never materialized for skewed keys. The number of pairs that match on a column is the sum,
over its values, of the old row count times the new row count. The differences between an old amount and
all new amounts with the same key are derived from running totals over the sorted new amounts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import exact_product, to_wide_decimal
from twinledger.functions.sql import (
    any_of,
    array_of,
    named_columns,
    int_flag,
    quote,
    sum_or_zero,
)
from twinledger.operators.distributions import add_running_totals
from twinledger.operators.frames import sum_by, union_all
from twinledger.operators.pairing import TablePair, changed, new, old
from twinledger.sources.store import materialize


def per_column_differences(columns: Sequence[str]) -> dict[str, list[str]]:
    """Build a `differences` mapping with one entry per column, keyed by column name."""
    return {column: [column] for column in columns}


def aggregate_pair_diffs(
    table_pair: TablePair,
    differences: Mapping[str, Sequence[str]],
    amounts: Sequence[str] = (),
    by: Sequence[str] = (),
    by_new: Sequence[str] = (),
) -> DataFrame:
    """Return partial aggregates over all pairs, to be summed by any of the keys, `by` and `by_new`.

    `by` and `by_new` name low-cardinality columns of the old and the new row, respectively. The measures are:

    - `pairs`: the number of row pairs;
    - `diff_<name>` for each of `differences`: the number of pairs that differ in any of its columns;
    - for each of `amounts`, in cents: `old_<amount>` and `new_<amount>` with nulls as 0, and, for pairs
      where neither is null, `raised_<amount>` and `lowered_<amount>` (counts) and `gain_<amount>` and
      `loss_<amount>` (total increase and total decrease, both positive).
    """
    if amounts and by_new:
        raise ValueError("amounts can only be tallied by columns of the old row")
    table_pair = table_pair.in_cents(amounts)
    diffs_df = _compute_non_skewed_diffs(table_pair, differences, amounts, by, by_new)
    group_columns = [*table_pair.key_columns, *map(old, by), *map(new, by_new)]
    measures = diffs_df.columns[len(group_columns) :]
    if table_pair.has_crowded_keys:
        skewed_dfs = [_aggregate_skewed_mismatches(table_pair, differences, by, by_new)]
        if amounts:
            skewed_dfs.append(_aggregate_skewed_amounts(table_pair, amounts, by))
        zero_filled = (
            f"coalesce({quote(name)}, 0) AS {quote(name)}" for name in measures
        )
        diffs_df = diffs_df.union(
            union_all(skewed_dfs).selectExpr(*group_columns, *zero_filled)
        )
    return diffs_df.toDF(*table_pair.keys, *by, *by_new, *measures)


def _get_diff_columns(differences: Mapping[str, Sequence[str]]) -> list[str]:
    return list(
        dict.fromkeys(column for columns in differences.values() for column in columns)
    )


def _compute_non_skewed_diffs(
    table_pair: TablePair,
    differences: Mapping[str, Sequence[str]],
    amounts: Sequence[str],
    by: Sequence[str],
    by_new: Sequence[str],
) -> DataFrame:
    """Return one row of measures for each pair with a non-skewed key."""
    flags = {
        column: quote(f"changed_{column}") for column in _get_diff_columns(differences)
    }
    group_columns = [*table_pair.key_columns, *map(old, by), *map(new, by_new)]
    compared_df = table_pair.ordinary_pairs(
        [*flags, *amounts, *by], [*flags, *amounts, *by_new]
    ).selectExpr(
        *group_columns,
        *(f"{changed(column)} AS {flag}" for column, flag in flags.items()),
        *(side(amount) for amount in amounts for side in (old, new)),
    )
    measures = {"pairs": "1L"}
    for name, columns in differences.items():
        measures[f"diff_{name}"] = f"int({any_of(flags[column] for column in columns)})"
    for amount in amounts:
        old_amount, new_amount = old(amount), new(amount)
        measures |= {
            f"old_{amount}": f"coalesce({old_amount}, 0)",
            f"new_{amount}": f"coalesce({new_amount}, 0)",
            f"raised_{amount}": int_flag(f"{new_amount} > {old_amount}"),
            f"lowered_{amount}": int_flag(f"{new_amount} < {old_amount}"),
            f"gain_{amount}": f"greatest({new_amount} - {old_amount}, 0)",
            f"loss_{amount}": f"greatest({old_amount} - {new_amount}, 0)",
        }
    return compared_df.selectExpr(
        *group_columns, *(f"{expr} AS {quote(name)}" for name, expr in measures.items())
    )


def _aggregate_skewed_mismatches(
    table_pair: TablePair,
    differences: Mapping[str, Sequence[str]],
    by: Sequence[str],
    by_new: Sequence[str],
) -> DataFrame:
    """Count mismatches for skewed keys as total pairs minus matching pairs, using per-value row counts."""
    columns = _get_diff_columns(differences)
    # Every pair matches on the empty column set, so position 0 gives the total pair count.
    column_sets = [(), *differences.values()]
    histograms = []
    side_dfs = table_pair.crowded_rows([*columns, *by], [*columns, *by_new])
    for df, side, by_columns, count_column in zip(
        side_dfs, (old, new), (by, by_new), ("_old_rows", "_new_rows")
    ):
        digests = array_of(
            row_digest(map(side, column_set)) for column_set in column_sets
        )
        group_columns = [*table_pair.key_columns, *map(side, by_columns)]
        cells_df = df.selectExpr(
            *group_columns, f"posexplode({digests}) AS (_position, _digest)"
        )
        histograms.append(
            cells_df.groupBy(*group_columns, "_position", "_digest").agg(
                *named_columns(**{count_column: "count(*)"})
            )
        )

    match_counts = [
        sum_or_zero("_old_rows * _new_rows", f"_position = {position}")
        for position in range(len(column_sets))
    ]
    measures = {
        f"diff_{name}": f"{match_counts[0]} - {match_count}"
        for name, match_count in zip(differences, match_counts[1:])
    }
    return (
        histograms[0]
        .join(histograms[1].hint("merge"), [*table_pair.keys, "_position", "_digest"])
        .groupBy(*table_pair.key_columns, *map(old, by), *map(new, by_new))
        .agg(*named_columns(pairs=match_counts[0], **measures))
    )


def _build_amount_histogram(
    df: DataFrame, group_columns: Sequence[str], amounts: Iterable[str], prefix: str
) -> DataFrame:
    """Count `<prefix>_rows` and non-null `<prefix>_values` per group, amount (`_position`) and `_cents` (nulls as 0)."""
    cells_df = df.selectExpr(
        *group_columns, f"posexplode({array_of(amounts)}) AS (_position, _value)"
    )
    counts = named_columns(
        **{f"{prefix}_rows": "count(*)", f"{prefix}_values": "count(_value)"}
    )
    return materialize(
        cells_df.groupBy(
            *group_columns, "_position", *named_columns(_cents="coalesce(_value, 0)")
        ).agg(*counts)
    )


def _aggregate_skewed_amounts(
    table_pair: TablePair, amounts: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate amounts for skewed keys. For an old value x, gain = sum(the k larger new values) - k * x; loss is symmetric."""
    old_df, new_df = table_pair.crowded_rows([*amounts, *by], amounts)
    old_histogram_df = _build_amount_histogram(
        old_df, [*table_pair.key_columns, *map(old, by)], map(old, amounts), "own"
    )
    new_histogram_df = _build_amount_histogram(
        new_df, table_pair.key_columns, map(new, amounts), "partner"
    )

    # Add the old values to the new histogram with zero weight, so an equi-join can look up their running totals.
    group_columns = [*table_pair.keys, "_position"]
    weights = {
        "partner_rows": "partner_rows",
        "partner_values": "partner_values",
        "partner_cents": exact_product("_cents", "partner_values"),
    }
    cumulative_df = add_running_totals(
        sum_by(
            union_all([old_histogram_df, new_histogram_df]),
            [*group_columns, "_cents"],
            weights,
        ),
        group_columns,
        "_cents",
        weights,
    )
    count_above = "(total_partner_values - upto_partner_values)"
    per_value_exprs = {
        "old": f"own_rows * {exact_product('_cents', 'total_partner_rows')}",
        "new": "own_rows * total_partner_cents",
        "raised": f"own_values * {count_above}",
        "lowered": "own_values * (upto_partner_values - partner_values)",
        "gain": f"own_values * (total_partner_cents - upto_partner_cents - {to_wide_decimal('_cents')} * {count_above})",
        "loss": f"own_values * ({exact_product('_cents', 'upto_partner_values')} - upto_partner_cents)",
    }
    measures = {
        f"{measure}_{amount}": sum_or_zero(f"_{measure}", f"_position = {position}")
        for position, amount in enumerate(amounts)
        for measure in per_value_exprs
    }
    return (
        old_histogram_df.join(cumulative_df.hint("merge"), [*group_columns, "_cents"])
        .select(
            "*",
            *named_columns(
                **{f"_{measure}": expr for measure, expr in per_value_exprs.items()}
            ),
        )
        .groupBy(*table_pair.key_columns, *map(old, by))
        .agg(*named_columns(**measures))
    )
