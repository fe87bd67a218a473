"""Release acceptance gates, post-launch monitoring gates and the risk scorecard for the new system."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import (
    HAS_INVALID_DATE,
    IS_FABRICATED,
    IS_GENUINE,
    LACKS_REQUIRED_FIELD,
)
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import cents, exact_product, ratio, to_wide_decimal
from twinledger.functions.sql import (
    any_of,
    explode_rows,
    case_value,
    case_when,
    count_true,
    literal,
    named_columns,
    int_flag,
    is_in,
    sum_or_zero,
)
from twinledger.jobs.comparison import column_diffs
from twinledger.jobs.matching import match_summary
from twinledger.jobs.patterns import CHANGE_KINDS
from twinledger.jobs.reconciliation import TOLERANCE_CENTS, reconcile
from twinledger.jobs.statistics import POPULATED_LINE_COUNT_EXPRS
from twinledger.jobs.tallies import summary_tallies
from twinledger.jobs.validation import COVERAGE_CHECKS, FORMAT_CHECKS, VALIDATION_SUITE
from twinledger.operators.checks import run_checks
from twinledger.operators.frames import combine_single_rows, sum_by, union_all
from twinledger.operators.pairing import PairSpec
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs
from twinledger.session import run_concurrently
from twinledger.sources.tables import Source, Tables, open_tables


class Gate(NamedTuple):
    """A release criterion: a SQL metric expression and a pass condition on `measured` or other metrics."""

    name: str
    measured: str
    passed: str = "measured = 0"


# Quality gates that pass only if the listed checks find no issues.
ZERO_ISSUE_GATES = {
    "coverage_months": [check.name for check in COVERAGE_CHECKS],
    "esrd_consistency": ["esrd_regression"],
    "state_codes": ["invalid_state_code"],
    "death_consistency": ["claims_after_death", "summary_after_death"],
    "npi_format": [FORMAT_CHECKS["npi"].name],
}

# The weight of each risk domain, in percent.
DOMAIN_WEIGHTS = {
    "financial": 30,
    "clinical": 25,
    "demographic": 15,
    "completeness": 15,
    "temporal": 15,
}
# Defect rate thresholds, in percent. A domain's score is 1 plus the number of thresholds it exceeds.
SCORE_THRESHOLDS_PCT = (0.01, 0.1, 1.0, 5.0)
# Inclusive maximum score for each rating; anything above the last is 'critical'.
RATING_THRESHOLDS = {"low": 1.5, "medium": 2.5, "medium_high": 3.5, "high": 4.5}
# Columns compared per table pair and domain. A change in any of them marks a matched record as defective.
DOMAIN_COLUMNS = {
    layout.SUMMARY_PAIR: {
        "financial": layout.SUMMARY_AMOUNTS,
        "clinical": ("bene_esrd_ind", *layout.CONDITION_FLAGS),
        "demographic": (
            "bene_birth_dt",
            "bene_sex_ident_cd",
            "bene_race_cd",
            "sp_state_code",
            "bene_county_cd",
        ),
        "temporal": ("bene_death_dt", *layout.COVERAGE_MONTHS),
    },
    layout.CLAIM_PAIR: {
        "financial": layout.PAYMENTS,
        "clinical": (
            *CHANGE_KINDS["diagnosis"],
            *CHANGE_KINDS["procedure"],
            *layout.expand_numbered_columns(layout.PROVIDER),
        ),
        "temporal": layout.CLAIM_DATES,
    },
}


def acceptance_hard_gates(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the six release-blocking gates and return a go/no-go decision for the new system."""
    tables = open_tables(spark, source)
    exceeds_tolerance = any_of(
        f"{cents(f'{payer}_diff')} > {TOLERANCE_CENTS}" for payer in layout.PAYERS
    )
    claim_violations = {
        "bad_dates": HAS_INVALID_DATE,
        "incomplete": LACKS_REQUIRED_FIELD,
        "test_claims": IS_FABRICATED,
    }
    metrics_df = combine_single_rows(
        sum_by(
            summary_tallies(tables, ["tracked"]),
            [],
            {"pairs": "pairs", "identical": "pairs - diff_tracked"},
        ),
        sum_by(
            reconcile(tables.new), [], {"unreconciled": int_flag(exceeds_tolerance)}
        ),
        sum_by(
            tables.new.claims,
            [],
            {name: int_flag(condition) for name, condition in claim_violations.items()},
        ),
        sum_by(tables.new.summaries, [], {"test_summaries": int_flag(IS_FABRICATED)}),
    )
    schema_diff_count = sum(
        diff.status != "same"
        for pair in layout.TABLE_PAIRS
        for diff in column_diffs(tables, pair)
    )
    gates = [
        Gate(
            "record_accuracy",
            ratio("100D * identical", "greatest(pairs, 1)"),
            "measured >= 99.9D",
        ),
        Gate("financial_reconciliation", "unreconciled"),
        Gate("date_validity", "bad_dates"),
        Gate("required_fields", "incomplete"),
        Gate("no_fabricated_data", "test_summaries + test_claims"),
        Gate("schema_compatibility", str(schema_diff_count)),
    ]
    return _evaluate_gates(metrics_df, gates).selectExpr(
        "*", "min(passed) OVER () AS release_allowed"
    )


def acceptance_quality_gates(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the seven data quality gates for the new system. Failures require investigation."""
    tables = open_tables(spark, source)
    check_groups = {**ZERO_ISSUE_GATES, "bad_diagnoses": [FORMAT_CHECKS["icd9"].name]}
    required_checks = {
        name for check_names in check_groups.values() for name in check_names
    }
    results_df = run_checks(
        spark,
        tables.new,
        [check for check in VALIDATION_SUITE if check.name in required_checks],
    )

    def sum_check_results(column: str, check_names: list[str]) -> str:
        """Build SQL that sums `column` over the checks. The sum is null if any check errored, which fails its gate."""
        check_filter = is_in("check_name", check_names)
        return f"if(some({check_filter} AND error IS NOT NULL), NULL, {sum_or_zero(column, check_filter)})"

    issue_count_exprs = {
        name: sum_check_results("issues_found", check_names)
        for name, check_names in check_groups.items()
    }
    payments_df = aggregate_pair_diffs(
        tables.pairing(layout.CLAIM_PAIR).where(new_rows=IS_GENUINE),
        {},
        [layout.FIRST_PAYMENT],
    )
    metrics_df = combine_single_rows(
        results_df.agg(
            *named_columns(
                **issue_count_exprs,
                diagnoses=sum_check_results(
                    "total_checked", check_groups["bad_diagnoses"]
                ),
            )
        ),
        sum_by(
            payments_df,
            [],
            {
                f"{side}_cents": f"{side}_{layout.FIRST_PAYMENT}"
                for side in layout.SIDES
            },
        ),
    )
    valid_icd9_pct = f"if(diagnoses = 0, 100, {ratio('100 * (diagnoses - bad_diagnoses)', 'diagnoses')})"
    gates = [
        *(Gate(name, name) for name in ZERO_ISSUE_GATES),
        Gate("icd9_format", valid_icd9_pct, "measured >= 99"),
        Gate(
            "payment_ratio",
            ratio("new_cents", "old_cents"),
            "measured BETWEEN 0.99D AND 1.01D",
        ),
    ]
    return _evaluate_gates(metrics_df, gates)


def monitoring_gates(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the post-launch gates: mismatch rate variation across years and states, and line utilization drift."""
    tables = open_tables(spark, source)
    gates = [
        Gate("yearly_stability", "coalesce(yearly_spread, 0)", "measured <= 0.5"),
        Gate("geographic_uniformity", "coalesce(state_excess, 0)", "measured <= 2"),
        Gate("line_utilization", "coalesce(utilization_shift, 0)", "measured <= 5"),
    ]
    return _evaluate_gates(
        combine_single_rows(
            _compute_mismatch_rate_variation(tables), _compute_utilization_drift(tables)
        ),
        gates,
    )


def risk_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Score five risk domains from 1 to 5 by defect rate and compute a weighted 'overall' rating.

    A matched record is defective in a domain if any of its `DOMAIN_COLUMNS` changed. For completeness,
    every unmatched record counts as defective.
    """
    weight_expr = case_value(
        "domain", {domain: literal(weight) for domain, weight in DOMAIN_WEIGHTS.items()}
    )
    domain_scores_df = _count_defects_by_domain(open_tables(spark, source)).selectExpr(
        "*",
        f"{ratio('100D * defective', 'greatest(records, 1)')} AS defect_pct",
        f"1 + {count_true(f'defect_pct > {literal(threshold)}' for threshold in SCORE_THRESHOLDS_PCT)} AS score",
        f"{weight_expr} AS weight",
    )
    agg_exprs = named_columns(
        **{
            name: f"if(line = 'overall', NULL, max({name}))"
            for name in ("records", "defective", "defect_pct")
        },
        score="sum(score * weight) / sum(weight)",
        weight="sum(weight) / 100",
        weighted_score="sum(score * weight) / 100",
    )
    rating_expr = case_when(
        {
            name: f"score <= {literal(max_score)}"
            for name, max_score in RATING_THRESHOLDS.items()
        },
        "critical",
    )
    scorecard_df = (
        domain_scores_df.selectExpr("*", "explode(array(domain, 'overall')) AS line")
        .groupBy("line")
        .agg(*agg_exprs)
    )
    return scorecard_df.withColumnRenamed("line", "domain").select(
        "*", *named_columns(rating=rating_expr)
    )


def _count_defects_by_domain(tables: Tables) -> DataFrame:
    def count_changed_records(pair: PairSpec) -> DataFrame:
        digest_exprs = {
            domain: row_digest(columns)
            for domain, columns in DOMAIN_COLUMNS[pair].items()
        }
        counts_expr = explode_rows(
            {
                "domain": literal(domain),
                "records": sum_or_zero("pairs"),
                "defective": sum_or_zero(f"diff_{domain}"),
            }
            for domain in digest_exprs
        )
        return aggregate_pair_diffs(
            tables.pairing(pair).derive(**digest_exprs),
            per_column_differences(list(digest_exprs)),
        ).selectExpr(counts_expr)

    completeness_df = match_summary(tables).selectExpr(
        "'completeness' AS domain",
        "matched + old_only + new_only AS records",
        "old_only + new_only AS defective",
    )
    defect_count_dfs = [
        *run_concurrently(tables.spark, count_changed_records, DOMAIN_COLUMNS),
        completeness_df,
    ]
    return sum_by(union_all(defect_count_dfs), ["domain"], ["records", "defective"])


def _evaluate_gates(metrics_df: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Return one result row per gate from a single row of metrics. A gate with a null metric fails."""
    unpivot_expr = explode_rows(
        {"gate": literal(gate.name), "measured": f"double({gate.measured})"}
        for gate in gates
    )
    passed_expr = case_value("gate", {gate.name: gate.passed for gate in gates})
    return metrics_df.selectExpr("*", unpivot_expr).selectExpr(
        "gate", "measured", f"coalesce({passed_expr}, false) AS passed"
    )


def _compute_mismatch_rate_variation(tables: Tables) -> DataFrame:
    """Return the range of yearly mismatch rates in percentage points and the highest state-to-overall rate ratio."""
    count_exprs = {"pairs": "pairs", "mismatched": "diff_tracked"}
    diff_counts_df = summary_tallies(tables, ["tracked"], by=["sp_state_code"])
    unpivoted_df = diff_counts_df.selectExpr(
        "*", "stack(2, 'year', summary_year, 'state', sp_state_code) AS (cut, value)"
    )
    rate_struct = f"struct(mismatched / pairs AS rate, {to_wide_decimal('mismatched')} AS mismatched, pairs)"
    rate_extremes_df = sum_by(unpivoted_df, ["cut", "value"], count_exprs).agg(
        *named_columns(
            best_year=f"min(if(cut = 'year', {rate_struct}, NULL))",
            worst_year=f"max(if(cut = 'year', {rate_struct}, NULL))",
            worst_state=f"max(if(cut = 'state' AND value IS NOT NULL, {rate_struct}, NULL))",
            **{
                name: sum_or_zero(to_wide_decimal(name), "cut = 'year'")
                for name in count_exprs
            },
        )
    )
    # Compute each metric with a single division of exact integers so a value exactly at its threshold passes.
    yearly_spread = ratio(
        "100 * (worst_year.mismatched * best_year.pairs - best_year.mismatched * worst_year.pairs)",
        exact_product("worst_year.pairs", "best_year.pairs"),
    )
    max_state_ratio = ratio(
        "worst_state.mismatched * pairs", "mismatched * worst_state.pairs"
    )
    return rate_extremes_df.select(
        *named_columns(yearly_spread=yearly_spread, state_excess=max_state_ratio)
    )


def _compute_utilization_drift(tables: Tables) -> DataFrame:
    """Return the largest percentage-point change between systems in the distribution of paid lines per claim."""
    line_counts_df = union_all(
        system.claims.selectExpr(
            f"{POPULATED_LINE_COUNT_EXPRS['non_zero']} AS lines",
            f"1 AS {system.side}_n",
        )
        for system in tables.systems
    )
    histogram_df = sum_by(line_counts_df, ["lines"], ["old_n", "new_n"]).selectExpr(
        "*",
        *(
            f"{to_wide_decimal(f'sum({side}_n) OVER ()')} AS all_{side}"
            for side in layout.SIDES
        ),
    )
    drift_expr = ratio(
        "100 * abs(old_n * all_new - new_n * all_old)", "all_old * all_new"
    )
    return histogram_df.selectExpr(f"max({drift_expr}) AS utilization_shift")
