"""Discrepancies in matched beneficiary-years, by record, year, field, state, condition and service.

A pair is *mismatched* if it differs in any of `layout.TRACKED_FIELDS`. Its *dollar impact* is the sum
of the absolute differences of the nine amounts, where a difference is 0 if either value is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import IS_GENUINE
from twinledger.functions.numbers import dollars, percent, ratio
from twinledger.functions.sql import (
    array_of,
    explode_rows,
    count_true,
    literal,
    named_columns,
    literal_at,
    sum_or_zero,
)
from twinledger.jobs.tallies import IMPACT_CENTS, summary_tallies
from twinledger.operators.frames import (
    fill_missing_groups,
    create_literal_df,
    sum_by,
    get_top_weighted_rows,
)
from twinledger.operators.pairing import changed, new, old, build_row_pairs
from twinledger.operators.ranking import find_top_diff_candidates
from twinledger.operators.skew import repeat_rows
from twinledger.operators.tally import aggregate_pair_diffs
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

# Yearly rates are stable if their spread (max - min) is below this many percentage points.
MAX_STABLE_SPREAD = 0.1
_MISMATCHES = {"pairs": "pairs", "mismatched": "diff_tracked"}


def discrepancy_detail(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a change flag per tracked field and the signed and absolute dollar differences for every summary pair."""
    return open_tables(spark, source).keep(Store(spark, output_dir), pair_details)


def worst_discrepancies(
    spark: SparkSession, source: Source, places: int = 100
) -> DataFrame:
    """Return the top `places` pairs by number of changed fields, breaking ties by absolute reimbursement change."""
    amount_columns = ("medreimb_ip", "medreimb_car")
    keys = layout.SUMMARY_PAIR.keys
    pairing = (
        open_tables(spark, source).pairing(layout.SUMMARY_PAIR).in_cents(amount_columns)
    )
    candidates_df = find_top_diff_candidates(
        pairing, layout.TRACKED_FIELDS, amount_columns, places
    )
    delta_exprs = {
        f"abs_delta_{amount}": dollars(f"score[{index}]")
        for index, amount in enumerate(amount_columns, 1)
    }
    top_pairs_df = get_top_weighted_rows(
        candidates_df, places, ", ".join(["score DESC", *keys]), "pairs"
    ).where("score[0] > 0")
    return top_pairs_df.select(
        "place", *keys, *named_columns(total_diffs="int(score[0])", **delta_exprs)
    )


def discrepancy_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mismatch rate and dollar impact per year, plus a null-year row with totals and a stability flag."""
    aggregates_df = summary_tallies(
        open_tables(spark, source), ["tracked"], with_amounts=True
    )
    yearly_df = sum_by(
        aggregates_df, ["summary_year"], {**_MISMATCHES, "impact": IMPACT_CENTS}
    )
    rollup_input_df = yearly_df.selectExpr(
        "explode(array(summary_year, NULL)) AS summary_year", *_MISMATCHES, "impact"
    )
    rates_df = fill_missing_groups(
        rollup_input_df, create_literal_df(spark, "summary_year int", [[None]])
    ).select(
        "summary_year",
        *_MISMATCHES,
        *named_columns(
            rate_pct=percent("mismatched", "pairs", 2), dollar_impact=dollars("impact")
        ),
    )
    yearly_rate_bps = "if(summary_year IS NOT NULL, rint(rate_pct * 100), NULL)"
    spread = f"(max({yearly_rate_bps}) OVER () - min({yearly_rate_bps}) OVER ()) / 100"
    return rates_df.selectExpr(
        "*",
        f"if(summary_year IS NULL AND count(summary_year) OVER () > 1, {spread}, NULL) AS rate_spread",
    ).selectExpr("*", f"rate_spread < {literal(MAX_STABLE_SPREAD)} AS is_stable")


def discrepancy_by_field(spark: SparkSession, source: Source) -> DataFrame:
    """Count mismatches per tracked field and year, with each field's class, total and rank."""
    diff_columns = [f"diff_{field}" for field in layout.TRACKED_FIELDS]
    aggregates_df = summary_tallies(open_tables(spark, source), layout.TRACKED_FIELDS)
    yearly_df = sum_by(aggregates_df, ["summary_year"], ["pairs", *diff_columns])
    return (
        yearly_df.selectExpr(
            "summary_year",
            "pairs",
            f"posexplode({array_of(diff_columns)}) AS (position, mismatches)",
        )
        .where("mismatches > 0")
        .selectExpr(
            f"{literal_at(layout.TRACKED_FIELDS, 'position')} AS field_name",
            "summary_year",
            f"{literal_at(layout.FIELD_CLASSES.values(), 'position')} AS field_class",
            "mismatches",
            "pairs",
            "sum(mismatches) OVER (PARTITION BY position) AS field_total",
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (ORDER BY field_total DESC, field_name) AS field_place",
        )
    )


def discrepancy_by_state(
    spark: SparkSession, source: Source, places: int = 25
) -> DataFrame:
    """Compute the mismatch rate by the old record's state and rank the `places` states with the highest rates."""
    aggregates_df = summary_tallies(
        open_tables(spark, source), ["tracked"], by=["sp_state_code"]
    )
    is_rankable = "(sp_state_code IS NOT NULL AND mismatched > 0)"
    rank_expr = (
        f"row_number() OVER (ORDER BY {is_rankable} DESC, rate_pct DESC, sp_state_code)"
    )
    return (
        sum_by(aggregates_df, ["sp_state_code"], _MISMATCHES)
        .selectExpr("*", f"{percent('mismatched', 'pairs', 3)} AS rate_pct")
        .selectExpr(
            "*",
            f"if({is_rankable} AND {rank_expr} <= {places}, {rank_expr}, NULL) AS worst_place",
        )
    )


def discrepancy_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mismatch rate and dollar impact for beneficiaries with and without each chronic condition."""
    aggregates_df = summary_tallies(
        open_tables(spark, source),
        ["tracked"],
        by=layout.CONDITION_FLAGS,
        with_amounts=True,
    )
    combinations_df = sum_by(
        aggregates_df, layout.CONDITION_FLAGS, {**_MISMATCHES, "impact": IMPACT_CENTS}
    )
    unpivot_expr = explode_rows(
        {"flag_column": literal(flag), "has_condition": f"{flag} <=> 1"}
        for flag in layout.CONDITION_FLAGS
    )
    conditions_df = sum_by(
        combinations_df.selectExpr("*", unpivot_expr),
        ["flag_column", "has_condition"],
        [*_MISMATCHES, "impact"],
    )
    return conditions_df.selectExpr(
        "* EXCEPT (impact)",
        f"{ratio('100D * mismatched', 'pairs')} AS rate_pct",
        f"{dollars('impact')} AS dollar_impact",
    )


def matched_divergence_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the dollar divergence of matched, genuine beneficiary-years by service and payer; 'all' is the subtotal."""
    genuine_pairing = (
        open_tables(spark, source)
        .pairing(layout.SUMMARY_PAIR)
        .where(IS_GENUINE, IS_GENUINE)
    )
    measures = ("old", "new", "gain", "loss", "raised", "lowered")
    totals_expr = explode_rows(
        {
            "service": literal(service),
            "payers": array_of([literal(payer), "'all'"]),
            **{
                measure: sum_or_zero(f"{measure}_{payer}_{service}")
                for measure in measures
            },
        }
        for service in layout.SERVICES
        for payer in layout.PAYERS
    )
    aggregates_df = aggregate_pair_diffs(
        genuine_pairing, differences={}, amounts=layout.SUMMARY_AMOUNTS
    )
    amounts_df = aggregates_df.selectExpr(totals_expr).selectExpr(
        "*", "explode(payers) AS payer"
    )
    dollar_columns = named_columns(
        old_sum=dollars("old"),
        new_sum=dollars("new"),
        net_diff=dollars("new - old"),
        row_abs_delta=dollars("gain + loss"),
    )
    return sum_by(amounts_df, ["service", "payer"], measures).select(
        "service", "payer", *dollar_columns, "raised", "lowered"
    )


@reusable_result("discrepancy_detail")
def pair_details(tables: Tables) -> DataFrame:
    """Return one row per summary pair with its change flags and dollar differences."""
    flag_exprs = {
        f"diff_{field}": f"int({changed(field)})" for field in layout.TRACKED_FIELDS
    }
    delta_exprs = {
        f"delta_{amount}": dollars(f"coalesce({new(amount)} - {old(amount)}, 0)")
        for amount in layout.SUMMARY_AMOUNTS
    }
    pairing = tables.pairing(layout.SUMMARY_PAIR).in_cents(layout.SUMMARY_AMOUNTS)
    pairs_df = build_row_pairs(pairing, [*layout.TRACKED_FIELDS, "sp_state_code"])
    details_df = pairs_df.select(
        *layout.SUMMARY_PAIR.keys,
        *named_columns(sp_state_code=old("sp_state_code"), **flag_exprs, **delta_exprs),
        "pairs",
    )
    total_diffs = count_true(f"{flag} = 1" for flag in flag_exprs)
    abs_delta_exprs = (f"abs({delta}) AS abs_{delta}" for delta in delta_exprs)
    return repeat_rows(
        details_df.selectExpr("*", *abs_delta_exprs, f"{total_diffs} AS total_diffs"),
        "pairs",
    )
