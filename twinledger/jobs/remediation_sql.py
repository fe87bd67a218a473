"""DuckDB SQL implementation of the remediation worklist."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    FABRICATED,
    JOIN_CONDITIONS,
    divide_half_up,
    money,
    is_valid_date,
    union,
)
from twinledger.operators.pairing import PairSpec


def _build_issue_case_sql(column: str) -> str:
    old, new = f"o.{column}", f"n.{column}"
    is_scaled = f"{old} > 0 AND {divide_half_up(f'100 * {money(new)}', f'100 * {money(old)}', 2)} = 0.9"
    rules = [
        (layout.CLAIM_DATES, f"NOT {is_valid_date(new)}", "invalid_date"),
        (layout.PAYMENT, is_scaled, "scaled_payment"),
        (
            ("icd9", "line_icd9", "prf_physn", "hcpcs", "tax_num"),
            f"{new} IS NULL",
            "scrubbed_code",
        ),
        ("bene_birth_dt", f"{old} // 100 = {new} // 100", "birth_day"),
        (
            layout.COVERAGE_MONTHS,
            f"{old} BETWEEN 0 AND 12 AND {new} BETWEEN 0 AND 12",
            "coverage_months",
        ),
        (
            "sp_state_code",
            f"{old} BETWEEN 1 AND 56 AND {new} BETWEEN 1 AND 56",
            "state_change",
        ),
    ]
    when_clauses = "".join(
        f"WHEN {condition} THEN '{issue}' "
        for prefixes, condition, issue in rules
        if column.startswith(prefixes)
    )
    return f"CASE WHEN {old} IS NOT DISTINCT FROM {new} THEN NULL {when_clauses}ELSE 'other' END"


def _issues(pair: PairSpec, columns: list[str], year_expr: str) -> str:
    record_columns = f"'{pair.name}' AS table_pair, n.{pair.keys[0]} AS record_id, {year_expr} AS summary_year"
    issue_exprs = ", ".join(
        _build_issue_case_sql(column) for column in columns if column not in pair.keys
    )
    return f"""SELECT {record_columns}, 'fabricated' AS issue FROM {pair.new_table} n WHERE {FABRICATED}
        UNION SELECT {record_columns}, unnest([{issue_exprs}])
        FROM {pair.old_table} o JOIN (FROM {pair.new_table} WHERE NOT {FABRICATED}) n ON {JOIN_CONDITIONS[pair]}"""


_SUMMARY_ISSUES = _issues(
    layout.SUMMARY_PAIR, layout.SUMMARY_SCHEMA.names, "n.summary_year"
)
_CLAIM_ISSUES = _issues(
    layout.CLAIM_PAIR, layout.CLAIM_SCHEMAS["new"].names, "NULL::INT"
)
REMEDIATION_WORKLIST = f"""
SELECT table_pair, record_id, summary_year, issue, verdict, priority
FROM ({union([_SUMMARY_ISSUES, _CLAIM_ISSUES])}) JOIN (VALUES
    ('fabricated', 'corruption', 2), ('invalid_date', 'corruption', 1), ('scaled_payment', 'modification', 1),
    ('scrubbed_code', 'corruption', 2), ('birth_day', 'modification', 3), ('coverage_months', 'acceptable', 3),
    ('state_change', 'acceptable', NULL), ('other', 'unclassified', NULL)
) kinds(issue, verdict, priority) USING (issue)
"""
