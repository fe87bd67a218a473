"""DuckDB SQL equivalents of the change-pattern jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_PAIRS,
    FABRICATED,
    NEW_IS_GENUINE,
    TOTAL_PAID,
    any_change,
    divide_half_up,
    money,
    total,
    union,
)


def _payment_pairs_sql(slot: int) -> str:
    return f"""(SELECT n.clm_id, {NEW_IS_GENUINE} AS genuine,
        {money(f"o.line_nch_pmt_amt_{slot}")} AS a, {money(f"n.line_nch_pmt_amt_{slot}")} AS b,
        o.line_alowd_chrg_amt_{slot} <> n.line_alowd_chrg_amt_{slot} AS other_charge FROM {CLAIM_PAIRS})"""


_RATIO = divide_half_up("100 * b", "100 * a", 2)

LARGEST_PAYMENT_CHANGES = f"""
SELECT row_number() OVER (ORDER BY abs(b - a) DESC, clm_id, a, b)::INT AS place, clm_id, a::DOUBLE AS old_payment,
    b::DOUBLE AS new_payment, (b - a)::DOUBLE AS payment_diff, {divide_half_up("100 * b", "100 * a", 4)} AS ratio
FROM {_payment_pairs_sql(1)} WHERE a <> b QUALIFY place <= 50
"""

PAYMENT_RATIO_HISTOGRAM = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, ratio)::INT AS place, ratio, count(*) AS pairs
FROM (SELECT {_RATIO} AS ratio FROM {_payment_pairs_sql(1)} WHERE genuine AND a > 0 AND b > 0) GROUP BY ratio QUALIFY place <= 20
"""

SCALED_PAYMENTS = union(
    f"""SELECT clm_id, {slot} AS slot, a::DOUBLE AS old_payment, b::DOUBLE AS new_payment, (a - b)::DOUBLE AS shortfall
    FROM {_payment_pairs_sql(slot)} WHERE genuine AND a > 0 AND b > 0 AND {_RATIO} = 0.9"""
    for slot in range(1, 14)
)

PAYMENT_RATIO_BY_SLOT = union(
    f"""SELECT {slot} AS slot, {total("a")} AS old_total, {total("b")} AS new_total,
        {divide_half_up("100 * coalesce(sum(b), 0)", "100 * sum(a)", 4)} AS overall_ratio,
        count(*) FILTER (a <> b) AS payment_changed, count(*) FILTER (other_charge) AS allowed_changed,
        count(*) FILTER (a <> b AND a > 0 AND {_RATIO} = 0.9) AS at_ratio_090,
        avg(b / nullif(a, 0)) FILTER (a <> b AND a > 0) AS avg_changed_ratio
    FROM {_payment_pairs_sql(slot)} WHERE genuine""" for slot in range(1, 14)
)

NULLED_FIELDS = union(
    f"""SELECT '{column}' AS column_name, count(*) AS filled_in_old, count(*) FILTER (n.{column} IS NULL) AS nulled,
        count(*) FILTER (n.{column} IS NULL AND o.line_nch_pmt_amt_1 <> n.line_nch_pmt_amt_1 AND {NEW_IS_GENUINE})
            AS nulled_and_payment_changed
    FROM {CLAIM_PAIRS} WHERE o.{column} IS NOT NULL"""
    for column in ("icd9_dgns_cd_1", "prf_physn_npi_1", "hcpcs_cd_1", "tax_num_1")
)

_KIND_PREFIXES = {
    "beneficiary": ("desynpuf_id",),
    "dates": ("clm_from_dt", "clm_thru_dt"),
    "diagnosis": ("icd9_dgns_cd", "line_icd9_dgns_cd"),
    "provider": ("prf_physn_npi", "tax_num"),
    "procedure": ("hcpcs_cd",),
    "indicator": ("line_prcsg_ind_cd",),
    "payment": ("line_nch_pmt_amt",),
    "allowed": ("line_alowd_chrg_amt",),
    "cost_share": ("line_bene_", "line_coinsrnc_amt"),
}
_KINDS = ", ".join(
    f"CASE WHEN {any_change(c for c in layout.CLAIM_SCHEMAS['old'].names if c.startswith(prefixes))} THEN '{kind}' END"
    for kind, prefixes in _KIND_PREFIXES.items()
)
DEFECT_COOCCURRENCE = f"""
WITH pairs AS (SELECT [{_KINDS}] AS found FROM {CLAIM_PAIRS}), kinds AS (SELECT unnest({list(_KIND_PREFIXES)}) AS kind)
SELECT a.kind AS kind_a, b.kind AS kind_b, count(*) FILTER (list_contains(found, a.kind)) AS pairs_a,
    count(*) FILTER (list_contains(found, b.kind)) AS pairs_b,
    count(*) FILTER (list_has_all(found, [a.kind, b.kind])) AS pairs_both,
    pairs_both * count(found) / nullif(pairs_a * pairs_b, 0) AS lift
FROM kinds a JOIN kinds b ON a.kind < b.kind LEFT JOIN pairs ON true GROUP BY a.kind, b.kind
"""

_ALL_ROWS = union(
    f"SELECT '{side}' AS side, clm_id::VARCHAR AS id, {TOTAL_PAID} AS paid, {FABRICATED} AS made_up FROM {table}"
    for side, table in layout.CLAIM_TABLES.items()
)
PAYMENT_BRIDGE = f"""
WITH claims AS (
    SELECT count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
        coalesce(sum(paid) FILTER (side = 'old'), 0) AS a, coalesce(sum(paid) FILTER (side = 'new'), 0) AS b,
        bool_or(made_up) AS made_up
    FROM (SELECT *, CASE WHEN id IS NULL THEN row_number() OVER () END AS single FROM ({_ALL_ROWS})) GROUP BY id, single
)
SELECT CASE WHEN new_rows = 0 THEN 'lost' WHEN old_rows = 0 AND made_up THEN 'fabricated'
            WHEN old_rows = 0 THEN 'phantom' WHEN old_rows <> new_rows THEN 'copies_differ'
            WHEN b < a THEN 'lowered' WHEN b > a THEN 'raised' ELSE 'unchanged' END AS cause,
    count(*) AS claim_ids, {total("a")} AS old_payment, {total("b")} AS new_payment, {total("b - a")} AS net_change
FROM claims GROUP BY cause
"""
