"""DuckDB SQL for the report's summary metrics."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_PAIRS,
    NEW_IS_GENUINE,
    SUMMARY_PAIRS,
    any_change,
    money,
    total,
)
from twinledger.jobs.comparison_sql import AGGREGATE_DIVERGENCE
from twinledger.jobs.validation_sql import VALIDATE_OLD_SYSTEM

PUBLISH_REPORT = f"""
SELECT (SELECT count(*) FROM beneficiary_summary) AS total_beneficiaries,
    (SELECT count(*) FROM carrier_claims) AS total_claims,
    (SELECT count(DISTINCT summary_year) FROM beneficiary_summary) AS summary_years,
    count(*) FILTER (passed) AS passed_checks, count(*) FILTER (NOT passed) AS failed_checks,
    (SELECT {total(money("abs_sum_diff"))} FROM ({AGGREGATE_DIVERGENCE}) WHERE column_name LIKE 'line_nch_pmt_amt%')
        AS total_claims_pmt_divergence,
    (SELECT count(*) FROM {CLAIM_PAIRS} WHERE {NEW_IS_GENUINE} AND {any_change(layout.PAYMENTS[:3])})
        AS claims_with_pmt_changes,
    (SELECT count(DISTINCT n.desynpuf_id) FROM {SUMMARY_PAIRS} WHERE {NEW_IS_GENUINE}
        AND {any_change(["bene_birth_dt", *layout.COVERAGE_MONTHS, "medreimb_ip", "medreimb_car"])})
        AS benes_with_any_change
FROM ({VALIDATE_OLD_SYSTEM})
"""
