"""DuckDB SQL implementations of the repair jobs."""

from twinledger.jobs.common_sql import FABRICATED, TOTAL_PAID, is_valid_date, total

CLEAN_NEW_CLAIMS = f"""
SELECT outcome, count(paid) AS claims, {total("paid")} AS total_payment
FROM (SELECT unnest(['fabricated', 'missing_id', 'invalid_date', 'missing_required', 'published']) AS outcome)
LEFT JOIN (
    SELECT {TOTAL_PAID} AS paid,
        CASE WHEN {FABRICATED} THEN 'fabricated' WHEN desynpuf_id IS NULL OR clm_id IS NULL THEN 'missing_id'
             WHEN NOT ({is_valid_date("clm_from_dt")} AND {is_valid_date("clm_thru_dt")}) THEN 'invalid_date'
             WHEN icd9_dgns_cd_1 IS NULL OR prf_physn_npi_1 IS NULL THEN 'missing_required'
             ELSE 'published' END AS outcome
    FROM new_carrier_claims
) USING (outcome) GROUP BY outcome
"""


def _build_match_status_sql(claims_table: str) -> str:
    symmetric_diff = f"(FROM trusted EXCEPT FROM {claims_table}) UNION ALL (FROM {claims_table} EXCEPT FROM trusted)"
    in_old, in_new = (
        f"EXISTS (FROM {table} WHERE clm_id = id)"
        for table in ("trusted", claims_table)
    )
    return f"""CASE WHEN NOT {in_old} AND NOT {in_new} THEN 'absent' WHEN NOT {in_new} THEN 'old_only'
        WHEN NOT {in_old} THEN 'new_only'
        WHEN EXISTS (FROM ({symmetric_diff}) WHERE clm_id = id) THEN 'different' ELSE 'equal' END"""


VERIFY_FIXES = f"""
WITH trusted AS (SELECT * REPLACE (clm_id::VARCHAR AS clm_id) FROM carrier_claims),
winners AS (
    FROM resent_claims QUALIFY row_number() OVER (PARTITION BY clm_id ORDER BY sent_at DESC, resend_id DESC) = 1
), corrected AS (
    FROM new_carrier_claims ANTI JOIN winners USING (clm_id)
    UNION ALL SELECT * EXCLUDE (resend_id, sent_at, resend_kind) FROM winners WHERE resend_kind = 'replace'
), ids AS (
    SELECT clm_id AS id FROM trusted UNION SELECT clm_id FROM new_carrier_claims UNION SELECT clm_id FROM resent_claims
)
SELECT *, count(*) AS claim_ids FROM (
    SELECT {_build_match_status_sql("new_carrier_claims")} AS status_before, {_build_match_status_sql("corrected")} AS status_after
    FROM ids WHERE id IS NOT NULL
) GROUP BY ALL
"""
