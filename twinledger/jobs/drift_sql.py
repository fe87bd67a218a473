"""The drift jobs as plain DuckDB SQL."""

from twinledger import layout
from twinledger.jobs.common_sql import FABRICATED, unnest_claim_lines, money, union

_LINES = union(
    f"SELECT '{side}' AS side, * FROM {unnest_claim_lines(table)}"
    for side, table in layout.CLAIM_TABLES.items()
)

PAYMENT_KS_DISTANCE = union(f"""WITH steps AS (
        SELECT x, (sum(a) OVER ())::BIGINT AS m, (sum(b) OVER ())::BIGINT AS n,
            abs(sum(a) OVER (ORDER BY x) * n - sum(b) OVER (ORDER BY x) * m) AS gap
        FROM (SELECT {amount} AS x, count(*) FILTER (side = 'old') AS a, count(*) FILTER (side = 'new') AS b
              FROM ({_LINES}) WHERE {amount} <> 0 GROUP BY x)
    )
    SELECT '{amount}' AS amount_name, coalesce(max(m), 0) AS old_values, coalesce(max(n), 0) AS new_values,
        max(gap) / nullif(old_values * new_values, 0) AS ks_distance,
        CASE WHEN ks_distance IS NOT NULL THEN first(x ORDER BY gap DESC, x) END AS at_amount
    FROM steps""" for amount in layout.LINE_AMOUNTS)


def _ranking_sql(table: str) -> str:
    return f"""(SELECT code, count(*) AS uses, row_number() OVER (ORDER BY count(*) DESC, code) AS place
    FROM (SELECT unnest([{", ".join(layout.DIAGNOSES)}]) AS code FROM {table}) WHERE code IS NOT NULL GROUP BY code)"""


DIAGNOSIS_RANK_PRESERVATION = f"""
SELECT code, coalesce(o.uses, 0) AS old_count, coalesce(n.uses, 0) AS new_count, o.place AS old_place,
    n.place AS new_place, n.place - o.place AS place_shift, coalesce(o.place = n.place, false) AS preserved
FROM {_ranking_sql("carrier_claims")} o FULL JOIN {_ranking_sql("new_carrier_claims")} n USING (code)
WHERE o.place <= 20 OR n.place <= 20
"""

BENFORD_FIRST_DIGITS = f"""
WITH found AS (
    SELECT CASE WHEN side = 'old' THEN 'old' WHEN {FABRICATED} THEN 'new_fabricated' ELSE 'new_other' END AS population,
        ltrim({money(layout.PAYMENT)}::VARCHAR, '0.')[1]::INT AS digit, 1 AS payment
    FROM ({_LINES}) WHERE {layout.PAYMENT} > 0
), counts AS (
    SELECT population, digit, count(payment) AS payments
    FROM (SELECT unnest(['old', 'new_fabricated', 'new_other']) AS population, range::INT AS digit FROM range(1, 10))
    LEFT JOIN found USING (population, digit) GROUP BY ALL
)
SELECT *, payments / nullif(sum(payments) OVER (PARTITION BY population), 0) AS observed_share,
    log10(1 + 1 / digit) AS expected_share, observed_share / expected_share AS share_ratio
FROM counts
"""

UTILIZATION_CONTINUITY = """
SELECT desynpuf_id, count(*) FILTER (is_old) AS old_claims, count(*) FILTER (NOT is_old) AS new_claims,
    100 * (new_claims - old_claims) / nullif(old_claims, 0) AS change_pct
FROM (SELECT desynpuf_id, true AS is_old FROM carrier_claims
      UNION ALL SELECT desynpuf_id, false FROM new_carrier_claims)
WHERE desynpuf_id IS NOT NULL GROUP BY desynpuf_id HAVING abs(new_claims - old_claims) > old_claims / 2
"""

PROVIDER_PANEL_STABILITY = f"""
SELECT prf_physn_npi AS provider, count(DISTINCT desynpuf_id) FILTER (side = 'old') AS old_patients,
    count(DISTINCT desynpuf_id) FILTER (side = 'new') AS new_patients,
    old_patients + new_patients - count(DISTINCT desynpuf_id) AS shared_patients,
    shared_patients / count(DISTINCT desynpuf_id) AS similarity
FROM ({_LINES}) WHERE prf_physn_npi IS NOT NULL AND desynpuf_id IS NOT NULL GROUP BY provider HAVING similarity < 1
"""
