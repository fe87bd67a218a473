"""DuckDB SQL equivalent of the daily reconciliation job. Rebuilds the full claims snapshot for each day."""

from twinledger import layout
from twinledger.jobs.common_sql import QUALIFIES, money, total

_LINES = ", ".join(
    f"unnest([{', '.join(layout.expand_numbered_columns(field))}]) AS {field}"
    for field in (layout.INDICATOR, *layout.LINE_AMOUNTS)
)
_GAPS = [
    f"coalesce(abs({money(f'{payer}_car')} - {payer}), 0)" for payer in layout.PAYERS
]

DAILY_RECONCILIATION = f"""
WITH days AS (SELECT sent_at::DATE AS sent_day FROM resent_claims UNION SELECT '-infinity'::DATE),
winners AS (
    FROM days JOIN resent_claims ON sent_at::DATE <= sent_day AND clm_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sent_day, clm_id ORDER BY sent_at DESC, resend_id DESC) = 1
), claims AS (
    FROM (FROM days, new_carrier_claims) ANTI JOIN winners USING (sent_day, clm_id)
    UNION ALL BY NAME FROM winners WHERE resend_kind = 'replace'
), sums AS (
    SELECT sent_day, desynpuf_id, summary_year, coalesce(sum({money(layout.PAYMENT)}), 0) AS medreimb,
        coalesce(sum({money(layout.DEDUCTIBLE)} + {money(layout.COINSURANCE)}), 0) AS benres,
        coalesce(sum({money(layout.PRIMARY_PAYER)}), 0) AS pppymt
    FROM (SELECT sent_day, desynpuf_id, clm_from_dt // 10000 AS summary_year, {_LINES} FROM claims)
    WHERE {QUALIFIES} GROUP BY ALL
), states AS (
    SELECT sent_day, medreimb, {" + ".join(_GAPS)} AS gap, greatest({", ".join(_GAPS)}) > 0.01 AS fails,
        lag(fails) OVER (PARTITION BY summary ORDER BY sent_day) AS failed
    FROM (FROM days, (SELECT *, row_number() OVER () AS summary FROM new_beneficiary_summary))
    LEFT JOIN sums USING (sent_day, desynpuf_id, summary_year)
)
SELECT sent_day, (SELECT count(*) FROM claims WHERE claims.sent_day = days.sent_day) AS claim_rows,
    count(medreimb) AS reconciled, count(*) FILTER (fails) AS failing,
    count(*) FILTER (fails AND NOT failed) AS newly_failing, count(*) FILTER (failed AND NOT fails) AS cleared,
    {total("gap")} AS abs_gap
FROM days LEFT JOIN states USING (sent_day) WHERE isfinite(sent_day) GROUP BY days.sent_day
"""
