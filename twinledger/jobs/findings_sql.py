"""DuckDB SQL equivalents of the findings jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    MISMATCHED,
    TOTAL_REIMBURSED,
    SUMMARY_PAIRS,
    delta,
    unpivot_columns,
    divide_half_up,
    money,
    pct,
    total,
)
from twinledger.jobs.comparison_sql import (
    AGGREGATE_DIVERGENCE,
    COMPARE_SYSTEMS,
    MISMATCH_COUNT,
    PAYMENT_MISMATCH_COLUMNS,
)
from twinledger.jobs.reconciliation_sql import FINANCIAL_RECONCILIATION
from twinledger.jobs.statistics_sql import CONDITION_PREVALENCE

_FIELD_COUNTS = f"SELECT {unpivot_columns(layout.TRACKED_FIELDS, MISMATCH_COUNT, 'n')} FROM {SUMMARY_PAIRS}"

ANALYSIS_FINDINGS = f"""
SELECT * FROM (
    SELECT count(*) AS pairs, count(*) FILTER ({MISMATCHED}) AS mismatched, pairs - mismatched AS identical,
        CASE WHEN pairs = 0 THEN 100 ELSE {pct("identical", "pairs", 2)} END AS accuracy_pct,
        CASE WHEN accuracy_pct >= 99.5 THEN 'low' WHEN accuracy_pct >= 98 THEN 'moderate' ELSE 'high' END AS risk_level
    FROM {SUMMARY_PAIRS}
), (
    SELECT sum(n)::BIGINT AS total_field_diffs,
        (sum(n) FILTER (column_name IN {layout.SUMMARY_AMOUNTS}))::BIGINT AS financial_field_diffs,
        first(column_name ORDER BY n DESC, list_position({list(layout.TRACKED_FIELDS)}, column_name))
            FILTER (n > 0) AS top_field,
        max(n) AS top_field_count, {pct("max(n)", "sum(n)", 1)} AS top_field_pct
    FROM ({_FIELD_COUNTS})
)
"""

FINANCIAL_IMPACT_FINDINGS = f"""
SELECT affected AS affected_beneficiaries, net::DOUBLE AS net_dollar_total, gross::DOUBLE AS abs_dollar_total,
    CASE WHEN gross = 0 THEN 'none' WHEN smallest >= 0 THEN 'overstates'
         WHEN largest <= 0 THEN 'understates' ELSE 'mixed' END AS direction,
    CASE WHEN reimbursed > 0 THEN {pct("100 * gross", "100 * reimbursed", 4)} ELSE 0 END AS pct_of_reimbursement,
    {divide_half_up("100 * gross", "100 * greatest(affected, 1)", 2)} AS per_beneficiary
FROM (SELECT count(DISTINCT o.desynpuf_id) AS affected FROM {SUMMARY_PAIRS} WHERE {MISMATCHED}),
    (SELECT sum({TOTAL_REIMBURSED}) AS reimbursed FROM beneficiary_summary),
    (SELECT coalesce(sum(d), 0) AS net, coalesce(sum(abs(d)), 0) AS gross, min(d) AS smallest, max(d) AS largest
     FROM (SELECT unnest([{", ".join(map(delta, layout.SUMMARY_AMOUNTS))}]) AS d FROM {SUMMARY_PAIRS}))
"""

_GAP = " + ".join(
    f"coalesce({money(f'reported_{payer}')} - {money(f'calc_{payer}_car')}, 0)"
    for payer in layout.PAYERS
)
DIVERGENCE_TOTALS = f"""
SELECT (SELECT {total(money("abs_sum_diff"))} FROM ({AGGREGATE_DIVERGENCE}) WHERE table_pair = 'beneficiary_summary')
        AS total_abs_delta,
    count(*) AS reconciled_rows, {total("gap")} AS total_signed_gap, {total("abs(gap)")} AS total_abs_gap,
    avg(gap) AS mean_signed_gap
FROM (SELECT {_GAP} AS gap FROM ({FINANCIAL_RECONCILIATION}))
"""

_CHECK_ORDER = [
    "missing_columns_in_new",
    "extra_columns_in_new",
    "type_mismatches",
    "row_count_difference",
    "keys_missing_in_new",
    "keys_extra_in_new",
    *(
        f"field_mismatch_{column}"
        for pair in layout.TABLE_PAIRS
        for column in pair.compared
    ),
    *(
        f"aggregate_divergence_{column}"
        for pair in layout.TABLE_PAIRS
        for column in pair.amounts
    ),
]
_NOTE = "SELECT any_value(impact) FROM impact_notes WHERE check_name = c.check_name AND table_prefix ="
IMPACT_NOTE = (
    f"left(coalesce(({_NOTE} split_part(table_pair, '_', 1)), ({_NOTE} ''), ''), 120)"
)
FINDINGS_DIGEST = f"""
SELECT category,
    row_number() OVER (
        PARTITION BY category ORDER BY table_pair, list_position({_CHECK_ORDER}, check_name)
    )::INT AS place,
    table_pair, check_name, metric_value, count(*) OVER (PARTITION BY category) AS category_findings,
    {IMPACT_NOTE} AS impact
FROM ({COMPARE_SYSTEMS}) c WHERE metric_value <> 0 QUALIFY place <= 15
"""

TOP_FINDINGS = f"""
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY abs(score) DESC, column_name)::INT AS place,
    column_name, score
FROM (
    SELECT 'fields' AS list_name, column_name, n::DOUBLE AS score FROM ({_FIELD_COUNTS}) WHERE n > 0
    UNION ALL SELECT 'payment_columns', column_name, mismatches FROM ({PAYMENT_MISMATCH_COLUMNS})
    UNION ALL SELECT 'divergences', column_name, sum_diff FROM ({AGGREGATE_DIVERGENCE})
        WHERE table_pair = 'beneficiary_summary'
    UNION ALL SELECT 'conditions', flag_column, coalesce(max(prevalence_pct), 0)
        FROM (SELECT unnest({list(layout.CONDITION_FLAGS)}) AS flag_column)
        LEFT JOIN ({CONDITION_PREVALENCE}) USING (flag_column) GROUP BY flag_column
) QUALIFY place <= 5
"""
