"""DuckDB SQL equivalents of the matching jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_JOIN_CONDITION,
    CLAIM_PAIRS,
    FABRICATED,
    JOIN_CONDITIONS,
    TOTAL_PAID,
    TOTAL_REIMBURSED,
    pct,
    total,
    union,
)
from twinledger.operators.pairing import PairSpec


def matches(pair: PairSpec) -> str:
    """Return SQL that full outer joins the old and new tables and labels each row with its match status."""
    keys = ", ".join(
        f"coalesce(n.{key}, o.{key}{'::VARCHAR' * (key == 'clm_id')}) AS {key}"
        for key in pair.keys
    )
    return f"""SELECT {keys}, CASE WHEN n.present IS NULL THEN 'old_only'
        WHEN o.present IS NULL THEN 'new_only' ELSE 'matched' END AS match_status
    FROM (SELECT *, 1 AS present FROM {pair.old_table}) o
    FULL JOIN (SELECT *, 1 AS present FROM {pair.new_table}) n ON {JOIN_CONDITIONS[pair]}"""


def _match_rates_sql(pair: PairSpec) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in pair.keys)
    distinct_key_count = f"count(DISTINCT ({', '.join(pair.keys)}))"
    return f"""SELECT '{pair.name}' AS table_pair, old_rows, new_rows, new_rows - old_rows AS row_diff, counts.*
    FROM (SELECT count(*) AS old_rows FROM {pair.old_table}), (SELECT count(*) AS new_rows FROM {pair.new_table}), (
        SELECT count(*) FILTER (match_status = 'matched') AS matched,
            count(*) FILTER (match_status = 'old_only') AS old_only,
            count(*) FILTER (match_status = 'new_only') AS new_only, {pct("matched", "count(*)", 2)} AS match_rate,
            {distinct_key_count} FILTER (match_status = 'old_only' AND {keys_not_null}) AS keys_missing,
            {distinct_key_count} FILTER (match_status = 'new_only' AND {keys_not_null}) AS keys_extra
        FROM ({matches(pair)})
    ) counts"""


MATCH_BENEFICIARIES = matches(layout.SUMMARY_PAIR)
MATCH_CLAIMS = matches(layout.CLAIM_PAIR)

MATCH_RATES = f"""
SELECT *, (sum(abs(row_diff)) OVER ())::BIGINT AS phantom_total FROM ({union(map(_match_rates_sql, layout.TABLE_PAIRS))})
"""

BENEFICIARY_ID_OVERLAP = """
SELECT *, 100 * shared_ids / greatest(old_ids, 1) AS overlap_pct, overlap_pct > 90 AS passed FROM (
    SELECT o.summary_year, count(DISTINCT o.desynpuf_id) AS old_ids,
        (SELECT count(DISTINCT desynpuf_id) FROM new_beneficiary_summary
         WHERE summary_year = o.summary_year) AS new_ids,
        count(DISTINCT n.desynpuf_id) AS shared_ids
    FROM beneficiary_summary o LEFT JOIN new_beneficiary_summary n USING (desynpuf_id, summary_year)
    GROUP BY o.summary_year
)
"""

LOST_AND_ADDED_BENEFICIARIES = f"""
SELECT desynpuf_id, count(in_old + in_new) AS years_kept, count(*) - count(in_new) AS years_lost,
    count(*) - count(in_old) AS years_added,
    CASE WHEN count(in_new) = 0 THEN 'dropped' WHEN count(in_old) = 0 THEN 'added' ELSE 'years_differ' END AS outcome,
    {FABRICATED} AS fabricated
FROM (SELECT DISTINCT desynpuf_id, summary_year, 1 AS in_old FROM beneficiary_summary)
FULL JOIN (SELECT DISTINCT desynpuf_id, summary_year, 1 AS in_new FROM new_beneficiary_summary)
    USING (desynpuf_id, summary_year)
WHERE desynpuf_id IS NOT NULL GROUP BY desynpuf_id HAVING years_kept < count(*)
"""

FABRICATED_BENEFICIARIES = f"""
SELECT desynpuf_id, count(reported) AS summary_rows, count(paid) AS claims,
    {total("reported")} AS reported_reimbursement, {total("paid")} AS claim_payments
FROM (
    SELECT desynpuf_id, {TOTAL_REIMBURSED} AS reported FROM new_beneficiary_summary
    UNION ALL BY NAME SELECT desynpuf_id, {TOTAL_PAID} AS paid FROM new_carrier_claims
) WHERE {FABRICATED} GROUP BY desynpuf_id
"""

PHANTOM_CLAIMS = f"""
SELECT clm_id, desynpuf_id, clm_from_dt, {TOTAL_PAID}::DOUBLE AS total_payment,
    CASE WHEN {FABRICATED} THEN 'fabricated'
         WHEN desynpuf_id IN (SELECT desynpuf_id FROM beneficiary_summary) THEN 'known_beneficiary'
         ELSE 'unknown_beneficiary' END AS origin
FROM new_carrier_claims n ANTI JOIN carrier_claims o ON {CLAIM_JOIN_CONDITION}
"""

_SIGNATURE = "desynpuf_id, clm_from_dt, clm_thru_dt, prf_physn_npi_1, hcpcs_cd_1"
REKEYED_CLAIMS = f"""
SELECT {_SIGNATURE}, min(lost.clm_id) AS old_clm_id, min(phantom.clm_id) AS new_clm_id,
    CASE WHEN contains(new_clm_id, old_clm_id::VARCHAR) THEN 'respelled' ELSE 'replaced' END AS id_change
FROM (FROM carrier_claims o ANTI JOIN new_carrier_claims n ON {CLAIM_JOIN_CONDITION}) lost
JOIN (FROM new_carrier_claims n ANTI JOIN carrier_claims o ON {CLAIM_JOIN_CONDITION}) phantom USING ({_SIGNATURE})
GROUP BY {_SIGNATURE} HAVING count(DISTINCT lost.clm_id) = 1 AND count(DISTINCT phantom.clm_id) = 1
"""

MIXED_UP_BENEFICIARY_GROUPS = f"""
WITH RECURSIVE moves AS (
    SELECT o.desynpuf_id AS source, n.desynpuf_id AS target FROM {CLAIM_PAIRS} WHERE o.desynpuf_id <> n.desynpuf_id
), links AS (
    SELECT DISTINCT unnest([source, target]) AS one, unnest([target, source]) AS other FROM moves
), reach(member, reached) AS (
    SELECT one, one FROM links UNION SELECT member, other FROM reach JOIN links ON reached = one
)
SELECT member AS desynpuf_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM moves WHERE source = member) AS moved_out,
    (SELECT count(*) FROM moves WHERE target = member) AS moved_in
FROM reach GROUP BY member
"""
