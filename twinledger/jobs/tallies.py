"""Diff aggregates over matched row pairs, from which all comparison metrics are derived.

A standalone job computes only the aggregates it needs. A pipeline run computes all of them once per table pair
and persists them, so subsequent jobs read the stored aggregates instead of joining the tables again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from twinledger import layout
from twinledger.functions.claims import IS_GENUINE
from twinledger.functions.sql import added
from twinledger.operators.frames import sum_by
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs
from twinledger.sources.tables import Tables, reusable_result

# Each diff is defined by a column group; a row pair counts towards it if any column in the group changed.
SUMMARY_DIFF_COLUMN_GROUPS = {
    **per_column_differences([*layout.SUMMARY_PAIR.compared, *layout.SUMMARY_AMOUNTS]),
    "tracked": layout.TRACKED_FIELDS,
    "headline": (
        "bene_birth_dt",
        *layout.COVERAGE_MONTHS,
        "medreimb_ip",
        "medreimb_car",
    ),
}
CLAIM_DIFF_COLUMN_GROUPS = {
    **per_column_differences(
        [*layout.CLAIM_PAIR.compared, *layout.TRACKED_CLAIM_AMOUNTS]
    ),
    "headline": layout.expand_numbered_columns(layout.PAYMENT, upto=3),
}

GAIN_CENTS = added(f"gain_{amount}" for amount in layout.SUMMARY_AMOUNTS)
LOSS_CENTS = added(f"loss_{amount}" for amount in layout.SUMMARY_AMOUNTS)
IMPACT_CENTS = f"({GAIN_CENTS} + {LOSS_CENTS})"


def summary_tallies(
    tables: Tables,
    differences: Iterable[str],
    by: Sequence[str] = (),
    with_amounts: bool = False,
) -> DataFrame:
    """Return summary diff counts for at least the given `SUMMARY_DIFF_COLUMN_GROUPS`.

    Set `with_amounts` to also request gains and losses.
    """
    stored_df = tables.stored(all_summary_tallies)
    if stored_df is not None and set(by) <= set(stored_df.columns):
        return stored_df
    table_pair = tables.pairing(layout.SUMMARY_PAIR)
    amount_columns = layout.SUMMARY_AMOUNTS if with_amounts else ()
    return aggregate_pair_diffs(
        table_pair,
        {name: SUMMARY_DIFF_COLUMN_GROUPS[name] for name in differences},
        amount_columns,
        by,
    )


def claim_tallies(tables: Tables, differences: Iterable[str]) -> DataFrame:
    """Return claim diff counts for at least the given `CLAIM_DIFF_COLUMN_GROUPS`, by the new row's `is_genuine`."""
    stored_df = tables.stored(all_claim_tallies)
    if stored_df is not None:
        return stored_df
    table_pair = tables.pairing(layout.CLAIM_PAIR).derive(is_genuine=IS_GENUINE)
    return aggregate_pair_diffs(
        table_pair,
        {name: CLAIM_DIFF_COLUMN_GROUPS[name] for name in differences},
        by_new=["is_genuine"],
    )


@reusable_result("summary_tallies")
def all_summary_tallies(tables: Tables) -> DataFrame:
    """Aggregate all summary diffs by year and state. Only changed beneficiaries keep their ID, for distinct counts."""
    diffs_df = summary_tallies(
        tables, SUMMARY_DIFF_COLUMN_GROUPS, ["sp_state_code"], with_amounts=True
    )
    measures = [
        name
        for name in diffs_df.columns
        if name.startswith(("pairs", "diff_", "gain_", "loss_"))
    ]
    changed_id_expr = (
        "if(diff_tracked + diff_headline > 0, desynpuf_id, NULL) AS desynpuf_id"
    )
    group_keys = ["summary_year", "sp_state_code"]
    return sum_by(
        diffs_df.selectExpr(changed_id_expr, *group_keys, *measures),
        ["desynpuf_id", *group_keys],
        measures,
    )


@reusable_result("claim_tallies")
def all_claim_tallies(tables: Tables) -> DataFrame:
    """Aggregate all claim diffs into one row for genuine claims and one for the rest."""
    diffs_df = claim_tallies(tables, CLAIM_DIFF_COLUMN_GROUPS)
    return sum_by(
        diffs_df,
        ["is_genuine"],
        [name for name in diffs_df.columns if name.startswith(("pairs", "diff_"))],
    )


DIFF_AGGREGATORS_BY_PAIR = {
    layout.SUMMARY_PAIR: all_summary_tallies,
    layout.CLAIM_PAIR: all_claim_tallies,
}
