"""DuckDB SQL equivalents of the reconciliation jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    QUALIFIES,
    divide_half_up,
    unnest_claim_lines,
    money,
    pct,
    total,
    union,
)


def build_line_totals_sql(side: str) -> str:
    """Build a subquery that sums one system's qualifying claim lines per beneficiary and year."""
    return f"""(
        SELECT desynpuf_id, claim_year, count(*) AS line_count, coalesce(sum({money(layout.PAYMENT)}), 0) AS medreimb,
            coalesce(sum({money(layout.DEDUCTIBLE)} + {money(layout.COINSURANCE)}), 0) AS benres,
            coalesce(sum({money(layout.PRIMARY_PAYER)}), 0) AS pppymt
        FROM {unnest_claim_lines(layout.CLAIM_TABLES[side])}
        WHERE {QUALIFIES} AND desynpuf_id IS NOT NULL AND claim_year IS NOT NULL GROUP BY ALL
    )"""


BENEFICIARY_YEAR_JOIN_CONDITION = (
    "s.desynpuf_id = l.desynpuf_id AND s.summary_year = l.claim_year"
)


def reconciliation(side: str) -> str:
    """Build the reconciliation query for the old or new system."""
    amount_exprs = ", ".join(
        f"{p}_car AS reported_{p}, {p}::DOUBLE AS calc_{p}_car" for p in layout.PAYERS
    )
    diff_exprs = ", ".join(
        f"abs({money(f'{p}_car')} - {p})::DOUBLE AS {p}_diff" for p in layout.PAYERS
    )
    return f"""SELECT s.desynpuf_id, summary_year, {amount_exprs}, {diff_exprs}
        FROM {layout.SUMMARY_TABLES[side]} s JOIN {build_line_totals_sql(side)} l ON {BENEFICIARY_YEAR_JOIN_CONDITION}"""


FINANCIAL_RECONCILIATION = reconciliation("old")

RECONCILIATION_CHECKS = union(
    f"""SELECT 'financial_recon_{payer}_car' AS check_name, count(*) AS total_checked,
        count(*) FILTER (gap > 0.01) AS issues_found, {pct("issues_found", "total_checked", 2)} AS issue_pct,
        issues_found = 0 AS passed, coalesce({divide_half_up("sum(gap) * 100", "count(gap) * 100", 2)}, 0) AS avg_diff,
        coalesce(max(gap), 0)::DOUBLE AS max_diff, count(*) FILTER (gap <= 0.01) AS within_cent,
        count(*) FILTER (gap > 0.01 AND gap <= 1) AS up_to_1, count(*) FILTER (gap > 1 AND gap <= 100) AS up_to_100,
        count(*) FILTER (gap > 100) AS over_100
    FROM (SELECT {money(f"{payer}_diff")} AS gap FROM ({FINANCIAL_RECONCILIATION}))"""
    for payer in layout.PAYERS
)

RECONCILIATION_GAPS = f"""
SELECT desynpuf_id, summary_year::BIGINT AS data_year, 'no_lines' AS gap_kind, count(*) AS record_count,
    {total(money("medreimb_car"))} AS amount
FROM beneficiary_summary s ANTI JOIN {build_line_totals_sql("old")} l ON {BENEFICIARY_YEAR_JOIN_CONDITION} WHERE desynpuf_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT desynpuf_id, claim_year, 'no_summary', line_count, medreimb::DOUBLE
FROM {build_line_totals_sql("old")} l ANTI JOIN beneficiary_summary s ON {BENEFICIARY_YEAR_JOIN_CONDITION}
"""

_SIGNED_DIFF_SUM = " + ".join(
    f"coalesce({money(f'{payer}_car')} - {payer}, 0)" for payer in layout.PAYERS
)
RECONCILIATION_TOP_BENEFICIARIES = f"""
SELECT row_number() OVER (ORDER BY abs(sum(gap)) DESC, desynpuf_id)::INT AS place, desynpuf_id,
    sum(gap)::DOUBLE AS total_diff, count(*) AS year_records
FROM (SELECT s.desynpuf_id, {_SIGNED_DIFF_SUM} AS gap FROM beneficiary_summary s JOIN {build_line_totals_sql("old")} l ON {BENEFICIARY_YEAR_JOIN_CONDITION})
WHERE gap <> 0 GROUP BY desynpuf_id QUALIFY place <= 50
"""
