"""Data quality checks in plain DuckDB SQL, each built from a total count and an issue count subquery."""

from collections.abc import Iterable

from twinledger import layout
from twinledger.jobs.common_sql import money, pct, union
from twinledger.jobs.reconciliation_sql import reconciliation


def _build_check_sql(
    name: str, category: str, total_sql: str, issues_sql: str, decimals: int = 4
) -> str:
    return f"""SELECT *, {pct("issues_found", "total_checked", decimals)} AS issue_pct, issues_found = 0 AS passed
    FROM (
        SELECT '{name}' AS check_name, '{category}' AS category,
            (SELECT {total_sql}) AS total_checked, (SELECT {issues_sql}) AS issues_found)"""


def _build_key_integrity_checks(summaries: str, claims: str) -> list[str]:
    id_count = "count(DISTINCT desynpuf_id) FROM"
    duplicate_count = (
        f"count(*) FROM (SELECT 1 FROM {claims} GROUP BY clm_id HAVING count(*) > 1)"
    )
    return [
        *(
            _build_check_sql(
                name,
                "identity",
                f"{id_count} {left}",
                f"{id_count} {left} ANTI JOIN {right} USING (desynpuf_id)",
                2,
            )
            for name, left, right in (
                ("orphan_claims_beneficiaries", claims, summaries),
                ("beneficiaries_without_claims", summaries, claims),
            )
        ),
        _build_check_sql(
            "duplicate_claim_ids",
            "identity",
            f"count(DISTINCT clm_id) FROM {claims}",
            duplicate_count,
            2,
        ),
    ]


def _build_temporal_checks(summaries: str, claims: str) -> list[str]:
    row_count = f"count(*) FROM {claims}"
    id_count = f"count(DISTINCT desynpuf_id) FROM {summaries} a"
    claim_after_death = f"JOIN {summaries} USING (desynpuf_id) WHERE bene_death_dt <> 0 AND clm_from_dt > bene_death_dt"
    summary_after_death = (
        "a.bene_death_dt <> 0 AND b.summary_year > a.bene_death_dt // 10000"
    )
    return [
        _build_check_sql(
            "claims_after_death",
            "temporal",
            row_count,
            f"{row_count} {claim_after_death}",
        ),
        _build_check_sql(
            "claim_date_inversion",
            "temporal",
            row_count,
            f"{row_count} WHERE clm_from_dt > clm_thru_dt",
        ),
        _build_check_sql(
            "summary_after_death",
            "temporal",
            f"{id_count} WHERE bene_death_dt <> 0",
            f"{id_count} JOIN {summaries} b USING (desynpuf_id) WHERE {summary_after_death}",
        ),
    ]


def _build_cross_year_checks(summaries: str) -> list[str]:
    id_count = f"count(DISTINCT desynpuf_id) FROM {summaries} a"
    self_join = f"{id_count} JOIN {summaries} b USING (desynpuf_id) WHERE"
    demographics = {
        "sex": "bene_sex_ident_cd",
        "race": "bene_race_cd",
        "dob": "bene_birth_dt",
        "state": "sp_state_code",
    }
    esrd_regressed = "a.summary_year < b.summary_year AND a.bene_esrd_ind = 'Y' AND b.bene_esrd_ind IS DISTINCT FROM 'Y'"
    return [
        *(
            _build_check_sql(
                f"{name}_change_across_years",
                "demographic",
                id_count,
                f"{self_join} a.{column} <> b.{column}",
            )
            for name, column in demographics.items()
        ),
        _build_check_sql(
            "esrd_regression", "clinical", id_count, f"{self_join} {esrd_regressed}"
        ),
    ]


def _build_range_checks(summaries: str) -> list[str]:
    row_count = f"count(*) FROM {summaries}"
    return [
        *(
            _build_check_sql(
                f"coverage_range_{column}",
                "coverage",
                row_count,
                f"{row_count} WHERE {column} NOT BETWEEN 0 AND 12",
            )
            for column in layout.COVERAGE_MONTHS
        ),
        _build_check_sql(
            "invalid_state_code",
            "demographic",
            row_count,
            f"{row_count} WHERE sp_state_code NOT BETWEEN 1 AND 56",
        ),
    ]


def _build_format_check(
    claims: str, code_type: str, category: str, columns: Iterable[str], pattern: str
) -> str:
    value_count = f"""count(*) FROM (SELECT trim(unnest([{", ".join(columns)}]), ' ') AS v FROM {claims}) WHERE v <> ''"""
    return _build_check_sql(
        f"{code_type}_format_validation",
        category,
        value_count,
        f"{value_count} AND NOT regexp_full_match(v, '{pattern}')",
    )


def _build_code_format_checks(claims: str) -> list[str]:
    return [
        _build_format_check(
            claims, "icd9", "clinical", layout.DIAGNOSES, "[A-Za-z0-9]{3,5}"
        ),
        _build_format_check(
            claims,
            "npi",
            "identity",
            layout.expand_numbered_columns("prf_physn_npi", upto=5),
            "[0-9]{10}",
        ),
        _build_format_check(
            claims,
            "hcpcs",
            "clinical",
            layout.expand_numbered_columns("hcpcs_cd"),
            "[A-Za-z0-9]{5}",
        ),
        _build_format_check(
            claims,
            "tax_num",
            "identity",
            layout.expand_numbered_columns("tax_num"),
            "[0-9]{9}",
        ),
    ]


def build_validation_suite_sql(side: str) -> str:
    """Build the query that runs all 21 checks against one system."""
    summaries = layout.SUMMARY_TABLES[side]
    claims = layout.CLAIM_TABLES[side]
    row_count = f"count(*) FROM ({reconciliation(side)})"
    financial_checks = [
        _build_check_sql(
            f"financial_recon_{payer}_car",
            "financial",
            row_count,
            f"{row_count} WHERE {money(f'{payer}_diff')} > 0.01",
            2,
        )
        for payer in layout.PAYERS
    ]
    checks = (
        _build_key_integrity_checks(summaries, claims)
        + _build_temporal_checks(summaries, claims)
        + _build_cross_year_checks(summaries)
    )
    return union(
        checks
        + _build_range_checks(summaries)
        + financial_checks
        + _build_code_format_checks(claims)[:2]
    )


KEY_INTEGRITY_CHECKS = union(
    _build_key_integrity_checks("beneficiary_summary", "carrier_claims")
)
TEMPORAL_CHECKS = union(_build_temporal_checks("beneficiary_summary", "carrier_claims"))
CROSS_YEAR_CHECKS = union(_build_cross_year_checks("beneficiary_summary"))
RANGE_CHECKS = union(_build_range_checks("beneficiary_summary"))
CODE_FORMAT_CHECKS = f"SELECT * FROM ({union(_build_code_format_checks('carrier_claims'))}) WHERE total_checked > 0"
VALIDATE_OLD_SYSTEM = f"SELECT * FROM ({build_validation_suite_sql('old')}) WHERE total_checked > 0 OR check_name NOT LIKE '%format%'"

VALIDATION_BY_CATEGORY = f"""
SELECT coalesce(category, 'all') AS category, count(*) AS checks, count(*) FILTER (passed) AS passed_checks,
    count(*) FILTER (NOT passed) AS failed_checks, 0::BIGINT AS unrunnable_checks
FROM ({VALIDATE_OLD_SYSTEM}) GROUP BY ROLLUP (category)
"""

VALIDATE_BOTH_SYSTEMS = f"""
SELECT check_name, category, o.total_checked AS old_checked, o.issues_found AS old_issues,
    n.total_checked AS new_checked, n.issues_found AS new_issues, new_issues - old_issues AS issue_diff,
    CASE sign(new_issues::HUGEINT * greatest(old_checked, 1) - old_issues::HUGEINT * greatest(new_checked, 1))
        WHEN 1 THEN 'worse' WHEN -1 THEN 'better' ELSE 'same' END AS trend
FROM ({build_validation_suite_sql("old")}) o JOIN ({build_validation_suite_sql("new")}) n USING (check_name, category)
"""

_VIOLATION_CLAUSES = {
    "beneficiary_summary": {
        "beneficiary_id_not_null": "WHERE desynpuf_id IS NULL",
        "year_in_set": "WHERE summary_year NOT IN (2008, 2009, 2010)",
        "sex_in_set": "WHERE bene_sex_ident_cd NOT IN (1, 2)",
        "race_in_set": "WHERE bene_race_cd NOT IN (1, 2, 3, 5)",
        "beneficiary_year_unique": "GROUP BY desynpuf_id, summary_year HAVING count(*) > 1",
    },
    "carrier_claims": {
        "claim_id_not_null": "WHERE clm_id IS NULL",
        "claim_dates_in_range": "WHERE clm_from_dt NOT BETWEEN 19000101 AND 20301231"
        " OR clm_thru_dt NOT BETWEEN 19000101 AND 20301231",
        "payment_not_negative": "WHERE line_nch_pmt_amt_1 < 0",
        "date_inversions_rare": "WHERE clm_from_dt > clm_thru_dt",
    },
}
_EXPECTATIONS = union(
    f"""SELECT '{name}' AS expectation, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM (SELECT 1 FROM {table} {clause})) AS violations"""
    for table, clauses in _VIOLATION_CLAUSES.items()
    for name, clause in clauses.items()
)
DATA_EXPECTATIONS = f"""
SELECT *, violations = 0 OR (expectation = 'date_inversions_rare' AND 100 * violations < row_count) AS passed
FROM ({_EXPECTATIONS})
"""
