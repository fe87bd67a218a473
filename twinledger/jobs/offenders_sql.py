"""DuckDB SQL equivalents of the jobs that list records failing data quality checks."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    unpivot_columns,
    unnest_claim_lines,
    money,
    money_total,
    union,
)

RECORDS_AFTER_DEATH = """
WITH deaths AS (
    SELECT desynpuf_id, min(bene_death_dt) AS death_dt FROM beneficiary_summary WHERE bene_death_dt <> 0 GROUP BY ALL
)
SELECT desynpuf_id, death_dt, 'claim' AS record_kind, clm_id, clm_from_dt, NULL::INT AS summary_year
FROM carrier_claims JOIN deaths USING (desynpuf_id) WHERE clm_from_dt > death_dt
UNION ALL
SELECT desynpuf_id, death_dt, 'summary', NULL, NULL, summary_year
FROM beneficiary_summary JOIN deaths USING (desynpuf_id) WHERE summary_year > death_dt // 10000
"""

CROSS_YEAR_CHANGES = union(
    f"""SELECT DISTINCT desynpuf_id, '{kind}' AS change_kind, a.summary_year AS year_before,
        b.summary_year AS year_after, a.{column}::VARCHAR AS value_before, b.{column}::VARCHAR AS value_after
    FROM beneficiary_summary a JOIN beneficiary_summary b USING (desynpuf_id)
    WHERE a.summary_year < b.summary_year AND {condition}"""
    for kind, column, condition in (
        ("state_change", "sp_state_code", "a.sp_state_code <> b.sp_state_code"),
        (
            "esrd_regression",
            "bene_esrd_ind",
            "a.bene_esrd_ind = 'Y' AND b.bene_esrd_ind IS DISTINCT FROM 'Y'",
        ),
    )
)

_MATCHING_SUMMARY = (
    "SELECT 1 FROM beneficiary_summary s WHERE s.desynpuf_id = c.desynpuf_id"
)
_MATCHING_SUMMARY_IN_CLAIM_YEAR = (
    f"{_MATCHING_SUMMARY} AND summary_year = clm_from_dt // 10000"
)
CLAIMS_OUTSIDE_COVERAGE = f"""
SELECT clm_id, desynpuf_id, clm_from_dt,
    CASE WHEN desynpuf_id IS NULL OR clm_from_dt IS NULL THEN 'missing_key'
         WHEN NOT EXISTS ({_MATCHING_SUMMARY}) THEN 'unknown_beneficiary'
         WHEN NOT EXISTS ({_MATCHING_SUMMARY_IN_CLAIM_YEAR}) THEN 'no_summary_for_year' ELSE 'no_coverage' END AS reason
FROM carrier_claims c WHERE NOT EXISTS ({_MATCHING_SUMMARY_IN_CLAIM_YEAR} AND bene_hi_cvrage_tot_mons > 0)
"""

_CHARGED = money_total([layout.PAYMENT, layout.DEDUCTIBLE, layout.COINSURANCE])
PAYMENT_WATERFALL_VIOLATIONS = union(
    f"""SELECT '{side}' AS side, clm_id::VARCHAR AS clm_id, slot, coalesce(line_nch_pmt_amt, 0) AS payment,
        line_alowd_chrg_amt AS allowed, ({_CHARGED} - {money("allowed")})::DOUBLE AS excess,
        payment > allowed AS payment_over, excess > 0 AS waterfall_over
    FROM {unnest_claim_lines(table)} WHERE payment_over OR waterfall_over"""
    for side, table in layout.CLAIM_TABLES.items()
)

CONDITION_FLAGS_VS_DIAGNOSES = f"""
WITH flags AS (
    SELECT desynpuf_id, summary_year, flag_column, coalesce(bool_or(flag = 1), false) AS flagged
    FROM (SELECT *, {unpivot_columns(layout.CONDITION_FLAGS, "{0}", "flag", "flag_column")} FROM beneficiary_summary)
    WHERE desynpuf_id IS NOT NULL GROUP BY ALL
), diagnoses AS (
    SELECT DISTINCT desynpuf_id, clm_from_dt // 10000 AS summary_year, flag_column, true AS diagnosed
    FROM (SELECT desynpuf_id, clm_from_dt, unnest([{", ".join(layout.DIAGNOSES)}]) AS code FROM carrier_claims)
    JOIN condition_codes ON starts_with(trim(code, ' '), code_prefix)
)
SELECT flag_column, flags.summary_year,
    count(*) FILTER (flagged AND diagnosed) AS flagged_and_diagnosed,
    count(*) FILTER (flagged AND diagnosed IS NULL) AS flagged_only,
    count(*) FILTER (NOT flagged AND diagnosed) AS diagnosed_only,
    count(*) FILTER (NOT flagged AND diagnosed IS NULL) AS neither
FROM flags LEFT JOIN diagnoses USING (desynpuf_id, summary_year, flag_column) GROUP BY ALL
"""
