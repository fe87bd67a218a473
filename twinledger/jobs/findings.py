"""Key findings for the report summary. All conclusions are computed from the data rather than hard-coded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import IS_GENUINE, REIMBURSED_CENTS
from twinledger.functions.numbers import (
    cents,
    dollars,
    percent,
    ratio,
    rounded_ratio,
    to_wide_decimal,
)
from twinledger.functions.sql import (
    added,
    array_of,
    case_when,
    literal,
    named_columns,
    literal_at,
    sum_or_zero,
)
from twinledger.jobs.comparison import comparisons
from twinledger.jobs.reconciliation import SIGNED_GAP_CENTS, old_reconciliation
from twinledger.jobs.statistics import condition_prevalence
from twinledger.jobs.tallies import (
    GAIN_CENTS,
    LOSS_CENTS,
    claim_tallies,
    summary_tallies,
)
from twinledger.jobs.validation import validation_results
from twinledger.operators.comparison import (
    AMOUNT_CHECKS,
    amount_divergence,
    mismatch_counts,
)
from twinledger.operators.frames import (
    create_literal_df,
    combine_single_rows,
    sum_by,
    get_top_rows,
    union_all,
)
from twinledger.session import run_concurrently
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

# Minimum accuracy, in percent, for each risk level; below both thresholds the risk is 'high'.
RISK_LEVELS = {"low": 99.5, "moderate": 98.0}
DIGEST_TOP_N = 15
DIGEST_NOTE_LENGTH = 120


def analysis_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Report the accuracy of the new system's summaries, the risk level and the most frequently mismatched field."""
    diff_columns = [f"diff_{field}" for field in layout.TRACKED_FIELDS]
    aggregates_df = summary_tallies(
        open_tables(spark, source), [*layout.TRACKED_FIELDS, "tracked"]
    )
    totals_df = sum_by(
        aggregates_df, [], ["pairs", "diff_tracked", *diff_columns]
    ).selectExpr(
        "pairs",
        "diff_tracked AS mismatched",
        f"{added(diff_columns)} AS total_field_diffs",
        f"{added(f'diff_{amount}' for amount in layout.SUMMARY_AMOUNTS)} AS financial_field_diffs",
        f"{array_of(diff_columns)} AS counts",
    )
    risk_level = case_when(
        {
            level: f"accuracy_pct >= {literal(threshold)}"
            for level, threshold in RISK_LEVELS.items()
        },
        "high",
    )
    top_field = literal_at(
        layout.TRACKED_FIELDS, "array_position(counts, array_max(counts)) - 1"
    )
    return totals_df.selectExpr(
        "pairs",
        "mismatched",
        "pairs - mismatched AS identical",
        f"if(pairs = 0, 100D, {percent('identical', 'pairs', 2)}) AS accuracy_pct",
        f"{risk_level} AS risk_level",
        "total_field_diffs",
        "financial_field_diffs",
        f"if(total_field_diffs > 0, {top_field}, NULL) AS top_field",
        "array_max(counts) AS top_field_count",
        f"{percent('top_field_count', 'total_field_diffs', 1)} AS top_field_pct",
    )


def financial_impact_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Report the dollar divergence: size, direction, share of total reimbursement and mean per affected beneficiary."""
    tables = open_tables(spark, source)
    aggregates_df = summary_tallies(tables, ["tracked"], with_amounts=True)
    changes_df = aggregates_df.select(
        "desynpuf_id", "diff_tracked", *named_columns(gain=GAIN_CENTS, loss=LOSS_CENTS)
    )
    beneficiaries_df = sum_by(
        changes_df, ["desynpuf_id"], ["diff_tracked", "gain", "loss"]
    )
    totals_df = combine_single_rows(
        beneficiaries_df.agg(
            *named_columns(
                affected="count_if(diff_tracked > 0)",
                gain=sum_or_zero("gain"),
                loss=sum_or_zero("loss"),
            )
        ),
        sum_by(tables.old.summaries, [], {"reimbursed": REIMBURSED_CENTS}),
    )
    return totals_df.select(
        *named_columns(
            affected_beneficiaries="affected",
            net_dollar_total=dollars("gain - loss"),
            abs_dollar_total=dollars("gain + loss"),
            direction=case_when(
                {
                    "none": "gain + loss = 0",
                    "overstates": "loss = 0",
                    "understates": "gain = 0",
                },
                "mixed",
            ),
            pct_of_reimbursement=f"if(reimbursed > 0, {percent('gain + loss', 'reimbursed', 4)}, 0D)",
            per_beneficiary=rounded_ratio(
                to_wide_decimal("gain + loss"), "greatest(affected, 1) * 100", 2
            ),
        )
    )


def divergence_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report the difference between the systems' summary totals, and between the old summaries and their claim lines.

    In `total_abs_delta`, changes net out within each of the nine amount columns but never across columns.
    """
    tables = open_tables(spark, source)
    divergence_df = summary_divergence(tables).agg(
        *named_columns(total_abs_delta=dollars(sum_or_zero(cents("abs_sum_diff"))))
    )
    gaps_df = old_reconciliation(tables).select(*named_columns(gap=SIGNED_GAP_CENTS))
    gap_aggs = named_columns(
        reconciled_rows="count(*)",
        total_signed_gap=dollars(sum_or_zero("gap")),
        total_abs_gap=dollars(sum_or_zero("abs(gap)")),
        mean_signed_gap=ratio("sum(gap)", "100 * count(*)"),
    )
    return combine_single_rows(divergence_df, gaps_df.agg(*gap_aggs))


def findings_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first 15 comparison checks with a non-zero metric per category, each with its impact note."""
    tables = open_tables(spark, source)
    findings_df = explained_comparisons(tables).where("metric_value <> 0")
    with_counts_df = findings_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY category) AS category_findings"
    )
    return get_top_rows(
        with_counts_df, DIGEST_TOP_N, "table_pair, position", by=["category"]
    ).selectExpr(
        "category",
        "place",
        "table_pair",
        "check_name",
        "metric_value",
        "category_findings",
        f"left(impact, {DIGEST_NOTE_LENGTH}) AS impact",
    )


def top_findings(spark: SparkSession, source: Source, top_n: int = 5) -> DataFrame:
    """Return top-N rankings of changed fields, changed payment columns, diverging amounts and prevalent conditions."""
    tables = open_tables(spark, source)
    scorers = {
        "fields": _changed_fields,
        "payment_columns": _changed_payment_columns,
        "divergences": _diverging_amounts,
        "conditions": _peak_prevalences,
    }

    def compute_scores(list_name: str) -> DataFrame:
        scores_df = scorers[list_name](tables).toDF("column_name", "score")
        return scores_df.selectExpr(
            f"{literal(list_name)} AS list_name",
            "column_name",
            "double(score) AS score",
        )

    return get_top_rows(
        union_all(run_concurrently(spark, compute_scores, scorers)),
        top_n,
        "abs(score) DESC, column_name",
        by=["list_name"],
    )


@reusable_result("headline")
def headline(tables: Tables) -> DataFrame:
    """Return a single row of record counts, validation outcomes and change metrics for each available new table."""
    metric_dfs = [
        tables.old.summaries.agg(*named_columns(total_beneficiaries="count(*)")),
        tables.old.claims.agg(*named_columns(total_claims="count(*)")),
        tables.old.summaries.agg(
            *named_columns(summary_years="count(DISTINCT summary_year)")
        ),
        validation_results(tables).agg(
            *named_columns(
                passed_checks="count_if(passed)", failed_checks="count_if(NOT passed)"
            )
        ),
    ]
    if layout.CLAIM_PAIR in tables.present_pairs():
        is_payment_check = (
            f"startswith(check_name, {literal(AMOUNT_CHECKS.prefix + layout.PAYMENT)})"
        )
        divergence_aggs = named_columns(
            total_claims_pmt_divergence=dollars(
                sum_or_zero(cents("metric_value"), is_payment_check)
            )
        )
        payment_change_aggs = named_columns(
            claims_with_pmt_changes=sum_or_zero("diff_headline", "is_genuine")
        )
        metric_dfs += [
            comparisons(tables).agg(*divergence_aggs),
            claim_tallies(tables, ["headline"]).agg(*payment_change_aggs),
        ]
    if layout.SUMMARY_PAIR in tables.present_pairs():
        changed_df = summary_tallies(tables, ["headline"]).where(
            f"diff_headline > 0 AND {IS_GENUINE}"
        )
        metric_dfs.append(
            changed_df.agg(
                *named_columns(benes_with_any_change="count(DISTINCT desynpuf_id)")
            )
        )
    return combine_single_rows(*metric_dfs)


def explained_comparisons(tables: Tables) -> DataFrame:
    """Add an `impact` to each comparison: the table-specific note, else the default, or empty if the metric is 0."""
    checks_df = comparisons(tables)
    if "impact_notes" not in tables:
        return checks_df.selectExpr("*", "'' AS impact")
    notes = tables["impact_notes"].distinct().groupBy("check_name")
    notes = notes.agg(
        *named_columns(
            notes="map_from_entries(collect_list(struct(table_prefix, impact)))"
        )
    )
    note_expr = "coalesce(notes[substring_index(table_pair, '_', 1)], notes[''], '')"
    return checks_df.join(notes, "check_name", "left").select(
        *checks_df.columns,
        *named_columns(impact=f"if(metric_value = 0, '', {note_expr})"),
    )


def summary_divergence(tables: Tables) -> DataFrame:
    """Compare the old and new totals of each of the nine amount columns across all summaries."""
    return amount_divergence(
        tables.pairing(layout.SUMMARY_PAIR), layout.SUMMARY_AMOUNTS
    )


def _changed_fields(tables: Tables) -> DataFrame:
    counts_df = mismatch_counts(
        summary_tallies(tables, layout.TRACKED_FIELDS), layout.TRACKED_FIELDS
    )
    return counts_df.where("mismatches > 0").select("column_name", "mismatches")


def _changed_payment_columns(tables: Tables) -> DataFrame:
    counts_df = mismatch_counts(
        claim_tallies(tables, layout.TRACKED_CLAIM_AMOUNTS),
        layout.TRACKED_CLAIM_AMOUNTS,
    )
    return counts_df.select("column_name", "mismatches")


def _diverging_amounts(tables: Tables) -> DataFrame:
    return summary_divergence(tables).select("column_name", "sum_diff")


def _peak_prevalences(tables: Tables) -> DataFrame:
    defaults_df = create_literal_df(
        tables.spark,
        "flag_column string, prevalence_pct double",
        [(flag, 0.0) for flag in layout.CONDITION_FLAGS],
    )
    return (
        union_all([condition_prevalence(tables.spark, tables), defaults_df])
        .groupBy("flag_column")
        .max("prevalence_pct")
    )
