"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_JOIN_CONDITION,
    FABRICATED,
    TOTAL_PAID,
    any_change,
    money,
    total,
)
from twinledger.jobs.ingest_sql import CLAIM_LINES, INGEST_CLAIM_FILES
from twinledger.jobs.reconciliation_sql import (
    BENEFICIARY_YEAR_JOIN_CONDITION,
    build_line_totals_sql,
)

_JUDGED = f"""EXISTS (FROM carrier_claims o WHERE {CLAIM_JOIN_CONDITION}) AS known,
    EXISTS (FROM carrier_claims o WHERE {CLAIM_JOIN_CONDITION} AND NOT {any_change(layout.PAYMENTS)}) AS agrees"""

STREAM_CLAIM_INGEST = f"""
SELECT file_id, side, count(paid) AS accepted_lines, count(reason) AS rejected_lines, {total("paid")} AS total_payment
FROM ({CLAIM_LINES}) LEFT JOIN (SELECT line_id, {TOTAL_PAID} AS paid FROM ({INGEST_CLAIM_FILES})) USING (line_id) GROUP BY ALL
"""

STREAM_CLAIM_COMPARISON = f"""
SELECT clm_from_dt // 100 AS service_month, count(*) AS new_claims, count(*) FILTER (NOT known) AS phantom,
    count(*) FILTER (known AND NOT agrees) AS payment_changed, count(*) FILTER ({FABRICATED}) AS fabricated
FROM (SELECT desynpuf_id, clm_from_dt, {_JUDGED} FROM new_carrier_claims n) GROUP BY ALL
"""

STREAM_RECONCILIATION = f"""
SELECT s.desynpuf_id, summary_year, medreimb_car AS reported, medreimb::DOUBLE AS calculated,
    line_count AS qualifying_lines, ({money("medreimb_car")} - medreimb)::DOUBLE AS difference
FROM new_beneficiary_summary s JOIN {build_line_totals_sql("new")} l ON {BENEFICIARY_YEAR_JOIN_CONDITION}
WHERE abs({money("medreimb_car")} - medreimb) > 0.01
"""

STREAM_DAILY_RESENDS = f"""
SELECT sent_at::DATE AS sent_day, count(*) AS messages, count(*) FILTER (is_void) AS voided,
    count(*) FILTER (NOT is_void AND NOT known) AS unknown_claims,
    count(*) FILTER (NOT is_void AND agrees) AS payments_right,
    count(*) FILTER (NOT is_void AND known AND NOT agrees) AS payments_wrong
FROM (SELECT sent_at, resend_kind = 'void' AS is_void, {_JUDGED} FROM (SELECT DISTINCT * FROM resent_claims) n)
GROUP BY ALL
"""
