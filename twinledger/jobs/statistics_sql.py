"""DuckDB SQL implementations of the descriptive statistics jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    PAID_LINE_COUNT,
    QUALIFIES,
    TOTAL_REIMBURSED,
    unpivot_columns,
    divide_half_up,
    unnest_claim_lines,
    money,
    pct,
    total,
    union,
)

CLAIM_LINES_TABLE = f"""
SELECT *, coalesce({QUALIFIES}, false) AS qualifies FROM {unnest_claim_lines("carrier_claims")}
WHERE coalesce(prf_physn_npi, tax_num, hcpcs_cd, line_prcsg_ind_cd, line_icd9_dgns_cd) IS NOT NULL
    OR {" OR ".join(f"{amount} <> 0" for amount in layout.LINE_AMOUNTS)}
"""

_POPULATED_LINE_COUNT_EXPRS = {
    "not_null": f"list_count([{', '.join(layout.PAYMENTS)}])",
    "non_zero": PAID_LINE_COUNT,
}
CLAIM_LINE_HISTOGRAM = union(
    f"SELECT '{basis}' AS basis, {count_expr}::INT AS populated_lines, count(*) AS claims FROM carrier_claims GROUP BY ALL"
    for basis, count_expr in _POPULATED_LINE_COUNT_EXPRS.items()
)

CLAIM_LINE_UTILIZATION = union(
    f"""SELECT '{basis}' AS basis, count(*) AS total_claims,
        coalesce({divide_half_up("sum(n)", "count(*)", 2)}, 0) AS avg_lines,
        coalesce(median(n), 0)::DOUBLE AS median_lines, coalesce(max(n), 0)::INT AS max_lines,
        {pct("count(*) FILTER (n <= 1)", "count(*)", 1)} AS pct_single_line,
        {pct("count(*) FILTER (n <= 3)", "count(*)", 1)} AS pct_lte_3_lines,
        {pct("count(*) FILTER (n <= 5)", "count(*)", 1)} AS pct_lte_5_lines
    FROM (SELECT {count_expr} AS n FROM carrier_claims)"""
    for basis, count_expr in _POPULATED_LINE_COUNT_EXPRS.items()
)

_POPULATIONS = {
    **dict.fromkeys(
        layout.CARRIER_AMOUNTS, "beneficiary_summary WHERE medreimb_car > 0"
    ),
    "line_nch_pmt_amt_1": "carrier_claims WHERE line_nch_pmt_amt_1 > 0",
}
PAYMENT_DISTRIBUTION = union(
    f"""SELECT '{column}' AS column_name, count(c) AS value_count, min(c) / 100 AS min_value, max(low) / 100 AS q1,
        median(c) / 100 AS median_value, max(high) / 100 AS q3, max(c) / 100 AS max_value, avg(c) / 100 AS mean_value,
        count(*) FILTER (c < low - 1.5 * (high - low) OR c > high + 1.5 * (high - low)) AS outliers
    FROM (
        SELECT c, quantile_cont(c, 0.25) OVER () AS low, quantile_cont(c, 0.75) OVER () AS high
        FROM (SELECT ({money(column)} * 100)::DOUBLE AS c FROM {source_sql})
    )"""
    for column, source_sql in _POPULATIONS.items()
)

_YEAR_FILTER = "WHERE summary_year = data_year"
YEARLY_TRENDS = f"""
SELECT data_year,
    (SELECT count(*) FROM beneficiary_summary {_YEAR_FILTER}) AS beneficiaries,
    (SELECT count(*) FROM carrier_claims WHERE clm_from_dt // 10000 IS NOT DISTINCT FROM data_year) AS claims,
    (SELECT {total(money("medreimb_ip"))} FROM beneficiary_summary {_YEAR_FILTER}) AS inpatient,
    (SELECT {total(money("medreimb_op"))} FROM beneficiary_summary {_YEAR_FILTER}) AS outpatient,
    (SELECT {total(money("medreimb_car"))} FROM beneficiary_summary {_YEAR_FILTER}) AS carrier,
    (SELECT {total(TOTAL_REIMBURSED)} FROM beneficiary_summary {_YEAR_FILTER}) AS old_total,
    (SELECT {total(TOTAL_REIMBURSED)} FROM new_beneficiary_summary {_YEAR_FILTER}) AS new_total
FROM (
    SELECT clm_from_dt // 10000 AS data_year FROM carrier_claims
    UNION SELECT summary_year FROM beneficiary_summary UNION SELECT summary_year FROM new_beneficiary_summary
)
"""

CONDITION_PREVALENCE = f"""
SELECT flag_column, summary_year, count(*) AS summary_rows, count(*) FILTER (flag = 1) AS flagged,
    {pct("flagged", "summary_rows", 1)} AS prevalence_pct
FROM (SELECT summary_year, {unpivot_columns(layout.CONDITION_FLAGS, "{0}", "flag", "flag_column")} FROM beneficiary_summary)
GROUP BY flag_column, summary_year
"""


def _build_top_values_sql(column: str, alias: str, condition: str) -> str:
    return f"""SELECT '{column}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS place,
        {column} AS {alias}, count(*) AS claims
    FROM carrier_claims WHERE {condition} GROUP BY {column} QUALIFY place <= 20"""


_PRIMARY_CODE_FORMATS = {
    "icd9_dgns_cd_1": "[A-Za-z0-9]{3,5}",
    "prf_physn_npi_1": "[0-9]{10}",
}
TOP_CODES_AND_PROVIDERS = union(
    _build_top_values_sql(column, "code", f"{column} IS NOT NULL")
    for column in _PRIMARY_CODE_FORMATS
)

BAD_CODE_VALUES = union(
    _build_top_values_sql(
        column, "bad_value", f"NOT regexp_full_match({column}, '{pattern}')"
    )
    for column, pattern in _PRIMARY_CODE_FORMATS.items()
)
