"""DuckDB SQL equivalents of the release gates and risk scorecard."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_PAIRS,
    FABRICATED,
    MISMATCHED,
    NEW_IS_GENUINE,
    PAID_LINE_COUNT,
    SUMMARY_PAIRS,
    any_change,
    money,
    is_valid_date,
    union,
)
from twinledger.jobs.comparison_sql import SCHEMA_DIFF
from twinledger.jobs.findings_sql import ANALYSIS_FINDINGS
from twinledger.jobs.matching_sql import MATCH_RATES
from twinledger.jobs.reconciliation_sql import reconciliation
from twinledger.jobs.validation_sql import build_validation_suite_sql


def _build_gate_sql(name: str, metric_sql: str, pass_condition: str = "= 0") -> str:
    return f"""SELECT '{name}' AS gate, measured, coalesce(measured {pass_condition}, false) AS passed
        FROM (SELECT (SELECT {metric_sql})::DOUBLE AS measured)"""


_COUNT_NEW_CLAIMS_WHERE = "count(*) FROM new_carrier_claims WHERE"
_NEW_IDS = "SELECT desynpuf_id FROM new_beneficiary_summary UNION ALL SELECT desynpuf_id FROM new_carrier_claims"
_MAX_RECONCILIATION_DIFF = money("greatest(medreimb_diff, benres_diff, pppymt_diff)")
_HARD_GATES = [
    _build_gate_sql(
        "record_accuracy",
        f"100 * identical / greatest(pairs, 1) FROM ({ANALYSIS_FINDINGS})",
        ">= 99.9",
    ),
    _build_gate_sql(
        "financial_reconciliation",
        f"count(*) FROM ({reconciliation('new')}) WHERE {_MAX_RECONCILIATION_DIFF} > 0.01",
    ),
    _build_gate_sql(
        "date_validity",
        f"{_COUNT_NEW_CLAIMS_WHERE} NOT ({is_valid_date('clm_from_dt')} AND {is_valid_date('clm_thru_dt')})",
    ),
    _build_gate_sql(
        "required_fields",
        f"{_COUNT_NEW_CLAIMS_WHERE} icd9_dgns_cd_1 IS NULL OR prf_physn_npi_1 IS NULL",
    ),
    _build_gate_sql(
        "no_fabricated_data", f"count(*) FROM ({_NEW_IDS}) WHERE {FABRICATED}"
    ),
    _build_gate_sql(
        "schema_compatibility", f"count(*) FROM ({SCHEMA_DIFF}) WHERE status <> 'same'"
    ),
]
ACCEPTANCE_HARD_GATES = (
    f"SELECT *, bool_and(passed) OVER () AS release_allowed FROM ({union(_HARD_GATES)})"
)

_SUM_ISSUES_WHERE_NAME_LIKE = "sum(issues_found) FROM checks WHERE check_name LIKE"
_PASS_RATE_PCT = (
    "coalesce(100 * (total_checked - issues_found) / nullif(total_checked, 0), 100)"
)
_PAYMENT_RATIO = f"coalesce(sum({money('n.line_nch_pmt_amt_1')}), 0) / nullif(sum({money('o.line_nch_pmt_amt_1')}), 0)"
_QUALITY_GATES = [
    _build_gate_sql(
        "coverage_months", f"{_SUM_ISSUES_WHERE_NAME_LIKE} 'coverage_range%'"
    ),
    _build_gate_sql(
        "esrd_consistency", f"{_SUM_ISSUES_WHERE_NAME_LIKE} 'esrd_regression'"
    ),
    _build_gate_sql(
        "state_codes", f"{_SUM_ISSUES_WHERE_NAME_LIKE} 'invalid_state_code'"
    ),
    _build_gate_sql(
        "death_consistency", f"{_SUM_ISSUES_WHERE_NAME_LIKE} '%after_death'"
    ),
    _build_gate_sql("npi_format", f"{_SUM_ISSUES_WHERE_NAME_LIKE} 'npi%'"),
    _build_gate_sql(
        "icd9_format",
        f"{_PASS_RATE_PCT} FROM checks WHERE check_name LIKE 'icd9%'",
        ">= 99",
    ),
    _build_gate_sql(
        "payment_ratio",
        f"{_PAYMENT_RATIO} FROM {CLAIM_PAIRS} WHERE {NEW_IS_GENUINE}",
        "BETWEEN 0.99 AND 1.01",
    ),
]
ACCEPTANCE_QUALITY_GATES = f"WITH checks AS MATERIALIZED ({build_validation_suite_sql('new')}) {union(_QUALITY_GATES)}"

_MISMATCH_RATE = f"SELECT 100 * avg({MISMATCHED}::INT) AS rate FROM {SUMMARY_PAIRS}"
_STATE_MISMATCH_RATES = (
    f"{_MISMATCH_RATE} WHERE o.sp_state_code IS NOT NULL GROUP BY o.sp_state_code"
)
_PAID_LINE_DISTRIBUTION = f"SELECT {PAID_LINE_COUNT} AS lines, 100 * count(*) / sum(count(*)) OVER () AS share FROM {{}} GROUP BY lines"
_UTILIZATION_DRIFT = f"""CASE WHEN count(o.share) * count(n.share) = 0 THEN 0
    ELSE max(abs(coalesce(o.share, 0) - coalesce(n.share, 0))) END
    FROM ({_PAID_LINE_DISTRIBUTION.format("carrier_claims")}) o FULL JOIN ({_PAID_LINE_DISTRIBUTION.format("new_carrier_claims")}) n USING (lines)"""
MONITORING_GATES = union(
    [
        _build_gate_sql(
            "yearly_stability",
            f"coalesce(max(rate) - min(rate), 0) FROM ({_MISMATCH_RATE} GROUP BY o.summary_year)",
            "<= 0.5",
        ),
        _build_gate_sql(
            "geographic_uniformity",
            f"coalesce(max(rate) / nullif(({_MISMATCH_RATE}), 0), 0) FROM ({_STATE_MISMATCH_RATES})",
            "<= 2",
        ),
        _build_gate_sql("line_utilization", _UTILIZATION_DRIFT, "<= 5"),
    ]
)

_CLINICAL_CODES = (
    *layout.DIAGNOSES,
    *layout.expand_numbered_columns("line_icd9_dgns_cd", "hcpcs_cd", "prf_physn_npi"),
)
_DEMOGRAPHICS = (
    "bene_birth_dt",
    "bene_sex_ident_cd",
    "bene_race_cd",
    "sp_state_code",
    "bene_county_cd",
)
_DEFECTS_BY_DOMAIN = union(
    f"SELECT '{domain}' AS domain, count(*) AS n, count(*) FILTER ({any_change(columns)}) AS bad FROM {pairs_sql}"
    for domain, pairs_sql, columns in (
        ("financial", SUMMARY_PAIRS, layout.SUMMARY_AMOUNTS),
        ("financial", CLAIM_PAIRS, layout.PAYMENTS),
        ("clinical", SUMMARY_PAIRS, ("bene_esrd_ind", *layout.CONDITION_FLAGS)),
        ("clinical", CLAIM_PAIRS, _CLINICAL_CODES),
        ("demographic", SUMMARY_PAIRS, _DEMOGRAPHICS),
        ("temporal", SUMMARY_PAIRS, ("bene_death_dt", *layout.COVERAGE_MONTHS)),
        ("temporal", CLAIM_PAIRS, layout.CLAIM_DATES),
    )
)
RISK_SCORECARD = f"""
WITH domains AS (
    SELECT domain, sum(n)::BIGINT AS records, sum(bad)::BIGINT AS defective,
        100 * defective / greatest(records, 1) AS defect_pct,
        CASE WHEN defect_pct > 5 THEN 5 WHEN defect_pct > 1 THEN 4 WHEN defect_pct > 0.1 THEN 3
             WHEN defect_pct > 0.01 THEN 2 ELSE 1 END AS score,
        CASE domain WHEN 'financial' THEN 0.30 WHEN 'clinical' THEN 0.25 ELSE 0.15 END AS weight
    FROM ({_DEFECTS_BY_DOMAIN}
          UNION ALL SELECT 'completeness', matched + old_only + new_only, old_only + new_only FROM ({MATCH_RATES}))
    GROUP BY domain
)
SELECT * REPLACE (score::DOUBLE AS score, weight::DOUBLE AS weight), (score * weight)::DOUBLE AS weighted_score,
    CASE WHEN score > 4.5 THEN 'critical' WHEN score > 3.5 THEN 'high' WHEN score > 2.5 THEN 'medium_high'
         WHEN score > 1.5 THEN 'medium' ELSE 'low' END AS rating
FROM (FROM domains UNION ALL SELECT 'overall', NULL, NULL, NULL, sum(score * weight), 1 FROM domains)
"""
