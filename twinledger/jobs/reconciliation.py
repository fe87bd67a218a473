"""Reconcile the carrier amounts reported in beneficiary summaries against the underlying claim lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import CLAIM_YEAR, LINE_QUALIFIES, explode_claim_lines
from twinledger.functions.numbers import (
    cents,
    dollars,
    percent,
    rounded_ratio,
    to_wide_decimal,
)
from twinledger.functions.sql import (
    added,
    explode_rows,
    literal,
    named_columns,
    sum_or_zero,
)
from twinledger.operators.frames import sum_by, get_top_rows, union_all
from twinledger.operators.skew import salted_join
from twinledger.sources.store import Store
from twinledger.sources.tables import (
    Source,
    SystemTables,
    Tables,
    open_tables,
    reusable_result,
)

BENEFICIARY_YEAR = ["desynpuf_id", "data_year"]
TOLERANCE_CENTS = 1
# Buckets for the absolute difference between reported and calculated amounts, in cents.
GAP_BUCKETS = {
    "within_cent": f"<= {TOLERANCE_CENTS}",
    "up_to_1": f"BETWEEN {TOLERANCE_CENTS + 1} AND 100",
    "up_to_100": "BETWEEN 101 AND 10000",
    "over_100": "> 10000",
}
# Line amount fields summed for each payer. If any of them is null, the line is excluded from that payer's total.
PAYER_FIELDS = {
    "medreimb": [layout.PAYMENT],
    "benres": [layout.DEDUCTIBLE, layout.COINSURANCE],
    "pppymt": [layout.PRIMARY_PAYER],
}
LINE_CENTS_BY_PAYER = {
    payer: added(map(cents, fields)) for payer, fields in PAYER_FIELDS.items()
}
# Reported minus calculated amount, summed across the three payers of a reconciled row.
SIGNED_GAP_CENTS = added(
    f"coalesce({cents(f'reported_{payer}')} - {cents(f'calc_{payer}_car')}, 0)"
    for payer in layout.PAYERS
)


def financial_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Recompute each old summary's carrier amounts from qualifying lines and write both with their differences."""
    return open_tables(spark, source).keep(Store(spark, output_dir), old_reconciliation)


def reconciliation_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and size of mismatches between each reported carrier amount and its claim line total."""
    checks_expr = explode_rows(
        {
            "check_name": literal(f"financial_recon_{payer}_car"),
            "total_checked": "count(*)",
            "issues_found": f"count_if({exceeds_tolerance(payer)})",
            "issue_pct": percent(
                f"count_if({exceeds_tolerance(payer)})", "count(*)", 2
            ),
            "passed": f"count_if({exceeds_tolerance(payer)}) = 0",
            **gap_aggregates(payer),
        }
        for payer in layout.PAYERS
    )
    return old_reconciliation(open_tables(spark, source)).selectExpr(checks_expr)


def reconciliation_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return beneficiary-years excluded from reconciliation because they have no summary or no qualifying lines."""
    old_system = open_tables(spark, source).old
    reported_df = key_by_beneficiary_year(old_system.summaries).select(
        *BENEFICIARY_YEAR, *named_columns(summaries="1", reported=cents("medreimb_car"))
    )
    combined_df = union_all([reported_df, line_totals(old_system.claims)])
    return (
        sum_by(
            combined_df,
            BENEFICIARY_YEAR,
            ["summaries", "reported", "qualifying_lines", "medreimb"],
        )
        .where("summaries = 0 OR qualifying_lines = 0")
        .selectExpr(
            *BENEFICIARY_YEAR,
            "if(summaries = 0, 'no_summary', 'no_lines') AS gap_kind",
            "summaries + qualifying_lines AS record_count",
            f"{dollars('reported + medreimb')} AS amount",
        )
    )


def reconciliation_top_beneficiaries(
    spark: SparkSession, source: Source, top_n: int = 50
) -> DataFrame:
    """Return the `top_n` beneficiaries by absolute net difference in carrier amounts across all payers and years."""
    totals_df = (
        old_reconciliation(open_tables(spark, source))
        .selectExpr("desynpuf_id", f"{SIGNED_GAP_CENTS} AS difference")
        .where("difference <> 0")
        .groupBy("desynpuf_id")
        .agg(
            *named_columns(
                total_diff=dollars("sum(difference)"), year_records="count(*)"
            )
        )
    )
    return get_top_rows(totals_df, top_n, "abs(total_diff) DESC, desynpuf_id")


def exceeds_tolerance(payer: str) -> str:
    """Return a SQL predicate for reconciled rows whose difference for `payer` exceeds the tolerance."""
    return f"{cents(f'{payer}_diff')} > {TOLERANCE_CENTS}"


def gap_aggregates(payer: str) -> dict[str, str]:
    """Return aggregate expressions for a payer's reconciliation differences: mean, maximum and count per bucket."""
    diff_cents = cents(f"{payer}_diff")
    return {
        "avg_diff": rounded_ratio(
            to_wide_decimal(sum_or_zero(diff_cents)),
            f"greatest(count({diff_cents}), 1) * 100",
            2,
        ),
        "max_diff": f"coalesce(max({payer}_diff), 0D)",
        **{
            bucket: f"count_if({diff_cents} {condition})"
            for bucket, condition in GAP_BUCKETS.items()
        },
    }


def line_totals(
    claims_df: DataFrame, payers: Sequence[str] = layout.PAYERS, by: Sequence[str] = ()
) -> DataFrame:
    """Count qualifying lines and sum each payer's cents per beneficiary, year and `by`. Supports streaming input."""
    amount_fields = [field for payer in payers for field in PAYER_FIELDS[payer]]
    lines_df = claims_df.where(
        "desynpuf_id IS NOT NULL AND clm_from_dt IS NOT NULL"
    ).selectExpr(
        "desynpuf_id",
        f"{CLAIM_YEAR} AS data_year",
        *by,
        explode_claim_lines(layout.INDICATOR, layout.ALLOWED, *amount_fields),
    )
    sum_exprs = {
        "qualifying_lines": "1",
        **{payer: LINE_CENTS_BY_PAYER[payer] for payer in payers},
    }
    return sum_by(lines_df.where(LINE_QUALIFIES), [*BENEFICIARY_YEAR, *by], sum_exprs)


def reconcile(system: SystemTables) -> DataFrame:
    """Return reported and calculated amounts and their absolute differences for each summary with qualifying lines.

    Payers with missing columns are skipped so that the others can still be reconciled.
    """
    available_columns = {*system.summaries.columns, *system.claims.columns}
    payers = [
        payer
        for payer, fields in PAYER_FIELDS.items()
        if available_columns
        >= {f"{payer}_car", *layout.expand_numbered_columns(*fields)}
    ]
    output_exprs = {}
    for payer in payers:
        output_exprs |= {
            f"reported_{payer}": f"{payer}_car",
            f"calc_{payer}_car": dollars(payer),
        }
    output_exprs |= {
        f"{payer}_diff": dollars(f"abs({cents(f'{payer}_car')} - {payer})")
        for payer in payers
    }
    amount_columns = [f"{payer}_car" for payer in payers]
    reported_df = key_by_beneficiary_year(system.summaries).select(
        *BENEFICIARY_YEAR, "summary_year", *amount_columns
    )
    matched_df = salted_join(
        reported_df, line_totals(system.claims, payers), BENEFICIARY_YEAR
    )
    return matched_df.select(
        "desynpuf_id", "summary_year", *named_columns(**output_exprs)
    )


@reusable_result("financial_reconciliation")
def old_reconciliation(tables: Tables) -> DataFrame:
    """Return the old system's reconciliation, which is shared by several checks and reports."""
    return reconcile(tables.old)


def key_by_beneficiary_year(summaries_df: DataFrame) -> DataFrame:
    """Drop summaries with a null ID and add `data_year` to match the join keys of `line_totals`."""
    return summaries_df.where("desynpuf_id IS NOT NULL").selectExpr(
        "*", "bigint(summary_year) AS data_year"
    )
