"""Internal consistency checks for a single system. To add a check, declare it in one of the lists below."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import DEATH_DATE
from twinledger.functions.dates import extract_year
from twinledger.functions.numbers import exact_product
from twinledger.functions.sql import (
    any_of,
    case_when,
    named_columns,
    is_in,
    is_out_of_range,
)
from twinledger.jobs.reconciliation import (
    gap_aggregates,
    exceeds_tolerance,
    old_reconciliation,
    reconcile,
)
from twinledger.operators.checks import (
    RESULT_COLUMNS,
    Check,
    CheckTarget,
    non_blank_count_expr,
    malformed_count_expr,
    out_of_range,
    run_checks,
)
from twinledger.operators.frames import sum_by, union_all
from twinledger.sources.store import Store
from twinledger.sources.tables import (
    Result,
    Source,
    SystemTables,
    Tables,
    open_tables,
    reusable_result,
)

logger = logging.getLogger(__name__)


def _get_id_presence(system: SystemTables) -> DataFrame:
    summary_ids_df = system.summaries.selectExpr("desynpuf_id", "false AS is_claim")
    claimant_ids_df = system.claims.selectExpr("desynpuf_id", "true AS is_claim")
    return summary_ids_df.union(claimant_ids_df).where("desynpuf_id IS NOT NULL")


def _build_beneficiary_timeline(system: SystemTables) -> DataFrame:
    """For each beneficiary and date, count claims starting on that date and summaries with an earlier death date.

    Rows are aggregated by date first, so window partitions stay small regardless of a beneficiary's claim count.
    """
    deaths_df = system.summaries.selectExpr(
        "desynpuf_id", f"{DEATH_DATE} AS day", "1 AS deaths"
    ).dropna()
    claims_df = system.claims.selectExpr(
        "desynpuf_id", "clm_from_dt AS day", "1 AS claims"
    )
    daily_counts_df = sum_by(
        union_all([deaths_df, claims_df]), ["desynpuf_id", "day"], ["deaths", "claims"]
    )
    return daily_counts_df.selectExpr(
        "claims",
        "sum(deaths) OVER (PARTITION BY desynpuf_id ORDER BY day) - deaths AS deaths_before",
    )


def _get_reconciliation(system: SystemTables) -> DataFrame:
    return (
        old_reconciliation(system.tables) if system.side == "old" else reconcile(system)
    )


SUMMARY_ROWS = CheckTarget(lambda system: system.summaries)
CLAIM_ROWS = CheckTarget(lambda system: system.claims)
BENEFICIARIES = CheckTarget(
    lambda system: system.summaries.where("desynpuf_id IS NOT NULL"),
    per=("desynpuf_id",),
)
KNOWN_IDS = CheckTarget(_get_id_presence, per=("desynpuf_id",))

KEY_INTEGRITY_CHECKS = [
    Check(
        "orphan_claims_beneficiaries",
        "identity",
        "Beneficiaries on claims who have no summary",
        KNOWN_IDS,
        issues="every(is_claim)",
        checked="some(is_claim)",
        decimals=2,
    ),
    Check(
        "beneficiaries_without_claims",
        "identity",
        "Beneficiaries with a summary who have no claim",
        KNOWN_IDS,
        issues="every(NOT is_claim)",
        checked="some(NOT is_claim)",
        decimals=2,
    ),
    Check(
        "duplicate_claim_ids",
        "identity",
        "Claim ids held by more than one row",
        CheckTarget(CLAIM_ROWS.build, per=("clm_id",)),
        issues="count(*) > 1",
        checked="clm_id IS NOT NULL",
        decimals=2,
    ),
]
TEMPORAL_CHECKS = [
    Check(
        "claims_after_death",
        "temporal",
        "Claims that start after the beneficiary's death, once for each summary that states it",
        CheckTarget(_build_beneficiary_timeline),
        issues="claims * deaths_before",
        checked="claims",
    ),
    Check(
        "claim_date_inversion",
        "temporal",
        "Claims that end before they start",
        CLAIM_ROWS,
        "clm_from_dt > clm_thru_dt",
    ),
    Check(
        "summary_after_death",
        "temporal",
        "Deceased beneficiaries with a summary for a later year",
        BENEFICIARIES,
        issues=f"max(summary_year) > {extract_year(f'min({DEATH_DATE})')}",
        checked=f"count({DEATH_DATE}) > 0",
    ),
]
CROSS_YEAR_CHECKS = [
    *(
        Check(
            f"{attribute}_change_across_years",
            "demographic",
            f"Beneficiaries with more than one value of {column}",
            BENEFICIARIES,
            issues=f"min({column}) <> max({column})",
        )
        for attribute, column in (
            ("sex", "bene_sex_ident_cd"),
            ("race", "bene_race_cd"),
            ("dob", "bene_birth_dt"),
            ("state", "sp_state_code"),
        )
    ),
    Check(
        "esrd_regression",
        "clinical",
        "Beneficiaries whose end-stage renal disease is gone in a later year",
        BENEFICIARIES,
        issues="min(if(bene_esrd_ind = 'Y', summary_year, NULL)) < max(if(bene_esrd_ind = 'Y', NULL, summary_year))",
    ),
]
COVERAGE_CHECKS = [
    Check(
        f"coverage_range_{column}",
        "coverage",
        f"Summaries whose {column} is no number of months in a year",
        SUMMARY_ROWS,
        issues=out_of_range(column, layout.MONTHS_RANGE),
    )
    for column in layout.COVERAGE_MONTHS
]
RANGE_CHECKS = [
    *COVERAGE_CHECKS,
    Check(
        "invalid_state_code",
        "demographic",
        "Summaries whose state code does not exist",
        SUMMARY_ROWS,
        issues=out_of_range("sp_state_code", layout.STATE_RANGE),
    ),
]
RECONCILIATION_CHECKS = [
    Check(
        f"financial_recon_{payer}_car",
        "financial",
        f"Summaries whose {payer}_car is more than a cent from the sum of their claim lines",
        CheckTarget(_get_reconciliation),
        issues=exceeds_tolerance(payer),
        decimals=2,
        details=gap_aggregates(payer),
    )
    for payer in layout.PAYERS
]
FORMAT_CHECKS = {
    code: Check(
        f"{code}_format_validation",
        category,
        f"Filled {code} codes that do not fit {pattern}",
        CLAIM_ROWS,
        issues=malformed_count_expr(columns, pattern),
        checked=non_blank_count_expr(columns),
    )
    for code, category, columns, pattern in (
        ("icd9", "clinical", layout.DIAGNOSES, layout.DIAGNOSIS_FORMAT),
        (
            "npi",
            "identity",
            layout.expand_numbered_columns(layout.PROVIDER, upto=5),
            layout.PROVIDER_FORMAT,
        ),
        (
            "hcpcs",
            "clinical",
            layout.expand_numbered_columns(layout.PROCEDURE),
            layout.PROCEDURE_FORMAT,
        ),
        (
            "tax_num",
            "identity",
            layout.expand_numbered_columns(layout.TAX_NUMBER),
            layout.TAX_NUMBER_FORMAT,
        ),
    )
}
VALIDATION_SUITE = [
    *KEY_INTEGRITY_CHECKS,
    *TEMPORAL_CHECKS,
    *CROSS_YEAR_CHECKS,
    *RANGE_CHECKS,
    *RECONCILIATION_CHECKS,
    FORMAT_CHECKS["icd9"],
    FORMAT_CHECKS["npi"],
]

EXPECTED_YEARS = (2008, 2009, 2010)
VALID_DATE_RANGE = (19000101, 20301231)
EXPECTATIONS = [
    Check(
        "beneficiary_id_not_null",
        "not_null",
        "Summaries without an id",
        SUMMARY_ROWS,
        "desynpuf_id IS NULL",
    ),
    *(
        Check(
            name,
            "in_set",
            f"Summaries with an unknown {column}",
            SUMMARY_ROWS,
            f"NOT {is_in(column, allowed)}",
        )
        for name, column, allowed in (
            ("year_in_set", "summary_year", EXPECTED_YEARS),
            ("sex_in_set", "bene_sex_ident_cd", layout.SEX_CODES),
            ("race_in_set", "bene_race_cd", layout.RACE_CODES),
        )
    ),
    Check(
        "beneficiary_year_unique",
        "unique",
        "Beneficiary-years with several summaries",
        CheckTarget(SUMMARY_ROWS.build, per=layout.SUMMARY_PAIR.keys),
        issues="count(*) > 1",
        checked="count(*)",
    ),
    Check(
        "claim_id_not_null",
        "not_null",
        "Claims without an id",
        CLAIM_ROWS,
        "clm_id IS NULL",
    ),
    Check(
        "claim_dates_in_range",
        "between",
        "Claims with an implausible date",
        CLAIM_ROWS,
        issues=any_of(
            is_out_of_range(date, VALID_DATE_RANGE) for date in layout.CLAIM_DATES
        ),
    ),
    Check(
        "payment_not_negative",
        "between",
        "Negative first-line payments",
        CLAIM_ROWS,
        f"{layout.FIRST_PAYMENT} < 0",
    ),
    Check(
        "date_inversions_rare",
        "rare",
        "Claims that end before they start",
        CLAIM_ROWS,
        issues="clm_from_dt > clm_thru_dt",
        tolerated_pct=1,
    ),
]


def key_integrity_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity between the old claims and summaries, and uniqueness of claim IDs."""
    return _run_old_system_checks(spark, source, KEY_INTEGRITY_CHECKS)


def temporal_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the old system for claims and summaries after death and for claims that end before they start."""
    return _run_old_system_checks(spark, source, TEMPORAL_CHECKS)


def cross_year_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that a beneficiary's sex, race, birth date and state stay constant and the ESRD flag never reverts."""
    return _run_old_system_checks(spark, source, CROSS_YEAR_CHECKS)


def range_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that coverage months and state codes in the old summaries are within their valid ranges."""
    return _run_old_system_checks(spark, source, RANGE_CHECKS)


def code_format_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the format of the diagnosis, provider, procedure and tax codes on the old claims."""
    return _run_old_system_checks(spark, source, FORMAT_CHECKS.values())


def data_expectations(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate `EXPECTATIONS` on the old tables: not null, uniqueness, allowed values, range and violation rate."""
    return _run_old_system_checks(spark, source, EXPECTATIONS).selectExpr(
        "check_name AS expectation",
        "total_checked AS row_count",
        "issues_found AS violations",
        "passed",
    )


def validate_old_system(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run `VALIDATION_SUITE` on the old system and persist the results, summary and reconciliation table.

    Checks that fail or cannot run are logged as warnings and never abort the job.
    """
    tables = open_tables(spark, source)
    store = Store(spark, output_dir)
    for result in build_validation_outputs(tables, store):
        tables.keep(store, result)
    for warning in format_validation_warnings(validation_results(tables)):
        logger.warning(warning)
    return validation_results(tables).select(*RESULT_COLUMNS)


def validation_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count the old system's passed, failed and unrunnable checks per category, with a total row labeled 'all'."""
    return validation_summary(open_tables(spark, source))


def validate_both_systems(spark: SparkSession, source: Source) -> DataFrame:
    """Run `VALIDATION_SUITE` on both systems to distinguish pre-existing issues from regressions in the new system."""
    results_df = union_all(
        run_checks(spark, system, VALIDATION_SUITE).selectExpr(
            "check_name",
            "category",
            f"total_checked AS {system.side}_checked",
            f"issues_found AS {system.side}_issues",
        )
        for system in open_tables(spark, source).systems
    )
    count_exprs = {
        name: f"max({name})"
        for name in ("old_checked", "old_issues", "new_checked", "new_issues")
    }
    # Cross-multiply to compare the two issue rates exactly.
    old_scaled = exact_product("old_issues", "greatest(new_checked, 1)")
    new_scaled = exact_product("new_issues", "greatest(old_checked, 1)")
    trend = case_when(
        {
            "worse": f"{new_scaled} > {old_scaled}",
            "better": f"{new_scaled} < {old_scaled}",
            "same": f"{new_scaled} = {old_scaled}",
        }
    )
    comparison_df = results_df.groupBy("check_name", "category").agg(
        *named_columns(**count_exprs)
    )
    return comparison_df.select(
        "*", *named_columns(issue_diff="new_issues - old_issues", trend=trend)
    )


@reusable_result("validation_results")
def validation_results(tables: Tables) -> DataFrame:
    """Return the `VALIDATION_SUITE` results for the old system, with each check's description and any error."""
    return _drop_empty_format_checks(
        run_checks(tables.spark, tables.old, VALIDATION_SUITE)
    )


@reusable_result("validation_summary")
def validation_summary(tables: Tables) -> DataFrame:
    """Count `validation_results` per category, with a total row labeled 'all'."""
    results_df = validation_results(tables).selectExpr(
        "explode(array(category, 'all')) AS category", "passed", "error"
    )
    return results_df.groupBy("category").agg(
        *named_columns(
            checks="count(*)",
            passed_checks="count_if(passed)",
            failed_checks="count_if(NOT passed)",
            unrunnable_checks="count(error)",
        )
    )


def build_validation_outputs(tables: Tables, store: Store) -> list[Result]:
    """Return the validation outputs to persist, in write order.

    If the reconciliation cannot be built, the previously stored one is invalidated and its checks report the error.
    """
    check_outputs = [validation_results, validation_summary]
    try:
        reconciliation_df = old_reconciliation(tables)
    except AnalysisException:
        store.withdraw(old_reconciliation.name)
        return check_outputs
    return [
        Result(old_reconciliation.name, lambda _: reconciliation_df),
        *check_outputs,
    ]


def format_validation_warnings(results_df: DataFrame) -> list[str]:
    """Return a warning message for each check that did not pass."""
    return [
        (
            f"{row.check_name} could not run: {row.error}"
            if row.error
            else f"{row.check_name}: {row.issues_found} issues"
        )
        for row in sorted(results_df.where("NOT passed").collect())
    ]


def _run_old_system_checks(
    spark: SparkSession, source: Source, checks: Iterable[Check]
) -> DataFrame:
    return _drop_empty_format_checks(
        run_checks(spark, open_tables(spark, source).old, checks)
    ).select(*RESULT_COLUMNS)


def _drop_empty_format_checks(results_df: DataFrame) -> DataFrame:
    """Drop format checks that had no populated codes to validate, since their results are not meaningful."""
    is_format_check = is_in(
        "check_name", (check.name for check in FORMAT_CHECKS.values())
    )
    return results_df.where(f"NOT ({is_format_check} AND total_checked <=> 0)")
