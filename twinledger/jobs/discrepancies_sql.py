"""The discrepancy jobs as plain DuckDB SQL."""

from twinledger import layout
from twinledger.jobs.common_sql import (
    DOLLAR_IMPACT,
    MISMATCHED,
    NEW_IS_GENUINE,
    SUMMARY_PAIRS,
    any_change,
    delta,
    unpivot_columns,
    money,
    pct,
    total,
    union,
)
from twinledger.jobs.comparison_sql import MISMATCH_COUNT

_COUNTS = f"count(*) AS pairs, count(*) FILTER ({MISMATCHED}) AS mismatched"

DISCREPANCY_DETAIL = f"""
SELECT o.desynpuf_id, o.summary_year, o.sp_state_code,
    {", ".join(f"{any_change([field])}::INT AS diff_{field}" for field in layout.TRACKED_FIELDS)},
    {", ".join(f"{delta(amount)}::DOUBLE AS delta_{amount}" for amount in layout.SUMMARY_AMOUNTS)},
    {", ".join(f"abs({delta(amount)})::DOUBLE AS abs_delta_{amount}" for amount in layout.SUMMARY_AMOUNTS)},
    {" + ".join(f"diff_{field}" for field in layout.TRACKED_FIELDS)} AS total_diffs
FROM {SUMMARY_PAIRS}
"""

WORST_DISCREPANCIES = f"""
SELECT row_number() OVER (
        ORDER BY total_diffs DESC, abs_delta_medreimb_ip DESC, abs_delta_medreimb_car DESC, desynpuf_id, summary_year
    )::INT AS place, desynpuf_id, summary_year, total_diffs, abs_delta_medreimb_ip, abs_delta_medreimb_car
FROM ({DISCREPANCY_DETAIL}) WHERE total_diffs > 0 QUALIFY place <= 100
"""

_RATES = f"{_COUNTS}, {pct('mismatched', 'pairs', 2)} AS rate_pct, {total(DOLLAR_IMPACT)} AS dollar_impact"
DISCREPANCY_BY_YEAR = f"""
WITH years AS (SELECT o.summary_year, {_RATES} FROM {SUMMARY_PAIRS} GROUP BY o.summary_year),
spread AS (
    SELECT CASE WHEN count(*) > 1 THEN {money("max(rate_pct)")} - {money("min(rate_pct)")} END AS points FROM years
)
SELECT *, NULL::DOUBLE AS rate_spread, NULL::BOOLEAN AS is_stable FROM years
UNION ALL
SELECT NULL, overall.*, points::DOUBLE, points < 0.1 FROM (SELECT {_RATES} FROM {SUMMARY_PAIRS}) overall, spread
"""

DISCREPANCY_BY_FIELD = f"""
SELECT *, dense_rank() OVER (ORDER BY field_total DESC, field_name)::INT AS field_place FROM (
    SELECT field_name, summary_year,
        CASE WHEN starts_with(field_name, 'sp_') THEN 'clinical'
             WHEN starts_with(field_name, 'bene_') THEN 'demographic' ELSE 'financial' END AS field_class,
        mismatches, pairs, (sum(mismatches) OVER (PARTITION BY field_name))::BIGINT AS field_total
    FROM (
        SELECT o.summary_year, count(*) AS pairs,
            {unpivot_columns(layout.TRACKED_FIELDS, MISMATCH_COUNT, "mismatches", "field_name")}
        FROM {SUMMARY_PAIRS} GROUP BY o.summary_year
    ) WHERE mismatches > 0
)
"""

DISCREPANCY_BY_STATE = f"""
WITH states AS (
    SELECT o.sp_state_code, {_COUNTS}, {pct("mismatched", "pairs", 3)} AS rate_pct
    FROM {SUMMARY_PAIRS} GROUP BY o.sp_state_code
)
SELECT * FROM states LEFT JOIN (
    SELECT sp_state_code, row_number() OVER (ORDER BY rate_pct DESC, sp_state_code)::INT AS worst_place
    FROM states WHERE sp_state_code IS NOT NULL AND mismatched > 0 QUALIFY worst_place <= 25
) USING (sp_state_code)
"""

DISCREPANCY_BY_CONDITION = union(
    f"""SELECT '{flag}' AS flag_column, coalesce(o.{flag} = 1, false) AS has_condition, {_COUNTS},
        100 * mismatched / pairs AS rate_pct, {total(DOLLAR_IMPACT)} AS dollar_impact
    FROM {SUMMARY_PAIRS} GROUP BY has_condition"""
    for flag in layout.CONDITION_FLAGS
)

_AMOUNTS = union(
    f"""SELECT '{service}' AS service, '{payer}' AS payer, sum(a) AS before, sum(b) AS after, sum(abs(b - a)) AS moved,
        count(*) FILTER (b > a) AS up, count(*) FILTER (b < a) AS down
    FROM (SELECT {money(f"o.{payer}_{service}")} AS a, {money(f"n.{payer}_{service}")} AS b
          FROM {SUMMARY_PAIRS} WHERE {NEW_IS_GENUINE})"""
    for service in layout.SERVICES
    for payer in layout.PAYERS
)
MATCHED_DIVERGENCE_BY_SERVICE = f"""
SELECT service, coalesce(payer, 'all') AS payer, {total("before")} AS old_sum, {total("after")} AS new_sum,
    {total("coalesce(after, 0) - coalesce(before, 0)")} AS net_diff, {total("moved")} AS row_abs_delta,
    {total("up", "BIGINT")} AS raised, {total("down", "BIGINT")} AS lowered
FROM ({_AMOUNTS}) GROUP BY service, ROLLUP (payer)
"""
