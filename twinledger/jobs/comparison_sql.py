"""The comparison jobs as plain DuckDB SQL."""

from pyspark.sql.types import StructType

from twinledger import layout
from twinledger.jobs.common_sql import (
    CLAIM_PAIRS,
    JOIN_CONDITIONS,
    SUMMARY_PAIRS,
    unpivot_columns,
    divide_half_up,
    money,
    pct,
    union,
)
from twinledger.jobs.matching_sql import matches
from twinledger.operators.pairing import PairSpec

MISMATCH_COUNT = "count(*) FILTER (o.{0} IS DISTINCT FROM n.{0})"


def _columns(table: str, side: str) -> str:
    return f"""(SELECT column_name, row_number() OVER ()::INT AS {side}_ordinal,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                         ELSE lower(column_type) END AS {side}_type
    FROM (DESCRIBE SELECT * FROM {table}))"""


SCHEMA_DIFF = union(
    f"""SELECT '{pair.name}' AS table_pair, column_name, old_ordinal, new_ordinal, old_type, new_type,
        CASE WHEN new_type IS NULL THEN 'missing_in_new' WHEN old_type IS NULL THEN 'extra_in_new'
             WHEN old_type <> new_type THEN 'type_mismatch' ELSE 'same' END AS status
    FROM {_columns(pair.old_table, "old")} FULL JOIN {_columns(pair.new_table, "new")} USING (column_name)"""
    for pair in layout.TABLE_PAIRS
)

FIELD_MISMATCHES = union(
    f"""SELECT '{pair.name}' AS table_pair, column_name, matched_rows, mismatches,
        {pct("mismatches", "matched_rows", 2)} AS mismatch_pct
    FROM (SELECT count(*) AS matched_rows, {unpivot_columns(pair.compared, MISMATCH_COUNT, "mismatches")}
          FROM {pair.old_table} o JOIN {pair.new_table} n ON {JOIN_CONDITIONS[pair]})"""
    for pair in layout.TABLE_PAIRS
)


def _sums_sql(table: str, pair: PairSpec) -> str:
    return f"""(SELECT {unpivot_columns(pair.amounts, f"coalesce(sum({money('{0}')}), 0)", "amount")},
        unnest([{", ".join(f"greatest(count({amount}), 1)" for amount in pair.amounts)}]) AS k FROM {table})"""


AGGREGATE_DIVERGENCE = union(
    f"""SELECT '{pair.name}' AS table_pair, column_name, o.amount::DOUBLE AS old_sum, n.amount::DOUBLE AS new_sum,
        (n.amount - o.amount)::DOUBLE AS sum_diff, abs(sum_diff) AS abs_sum_diff,
        {divide_half_up("100 * o.amount", "100 * o.k", 2)} AS old_avg, {divide_half_up("100 * n.amount", "100 * n.k", 2)} AS new_avg,
        {divide_half_up("100 * abs(n.amount * o.k - o.amount * n.k)", "100 * o.k * n.k", 2)} AS abs_avg_diff
    FROM {_sums_sql(pair.old_table, pair)} o JOIN {_sums_sql(pair.new_table, pair)} n USING (column_name)"""
    for pair in layout.TABLE_PAIRS
)


def _table_checks_sql(pair: PairSpec) -> str:
    column_count_sql = (
        f"count(*) FROM ({SCHEMA_DIFF}) WHERE table_pair = '{pair.name}' AND status ="
    )
    key_count_sql = (
        f"count(DISTINCT {pair.keys[0]}) FROM ({matches(pair)}) WHERE match_status ="
    )
    row_count_diff_sql = (
        f"abs(count(*) - (SELECT count(*) FROM {pair.new_table})) FROM {pair.old_table}"
    )
    return union(
        f"SELECT '{pair.name}', '{check_name}', '{category}', (SELECT {metric_sql})"
        for check_name, category, metric_sql in (
            (
                "missing_columns_in_new",
                "schema",
                f"{column_count_sql} 'missing_in_new'",
            ),
            ("extra_columns_in_new", "schema", f"{column_count_sql} 'extra_in_new'"),
            ("type_mismatches", "schema", f"{column_count_sql} 'type_mismatch'"),
            ("row_count_difference", "row_level", row_count_diff_sql),
            ("keys_missing_in_new", "row_level", f"{key_count_sql} 'old_only'"),
            ("keys_extra_in_new", "row_level", f"{key_count_sql} 'new_only'"),
        )
    )


COMPARE_SYSTEMS = f"""
SELECT table_pair, 'field_mismatch_' || column_name AS check_name, 'field_level' AS category,
    mismatches::DOUBLE AS metric_value
FROM ({FIELD_MISMATCHES})
UNION ALL
SELECT table_pair, 'aggregate_divergence_' || column_name, 'aggregate', abs_sum_diff FROM ({AGGREGATE_DIVERGENCE})
UNION ALL
{union(map(_table_checks_sql, layout.TABLE_PAIRS))}
"""

PAYMENT_MISMATCH_COLUMNS = f"""
SELECT column_name, mismatches, (sum(mismatches) OVER () - mismatches)::BIGINT AS other_mismatches,
    (sum(mismatches) OVER ())::BIGINT AS total_mismatches,
    row_number() OVER (ORDER BY mismatches DESC, old_ordinal)::INT AS place
FROM (SELECT {unpivot_columns(layout.TRACKED_CLAIM_AMOUNTS, MISMATCH_COUNT, "mismatches")} FROM {CLAIM_PAIRS})
JOIN {_columns("carrier_claims", "old")} USING (column_name)
"""


def _changes_sql(join_sql: str, keys: tuple[str, ...], schema: StructType) -> str:
    fields = [field for field in schema if field.name not in keys]

    def unnest_as_strings(table_alias: str) -> str:
        values = (
            (
                money(f"{table_alias}.{f.name}")
                if f.dataType.typeName() == "double"
                else f"{table_alias}.{f.name}"
            )
            for f in fields
        )
        return f"unnest([{', '.join(f'{value}::VARCHAR' for value in values)}])"

    return f"""FROM (
        SELECT {", ".join(f"n.{key}" for key in keys)}, unnest({[field.name for field in fields]}) AS column_name,
            {unnest_as_strings("o")} AS old_value, {unnest_as_strings("n")} AS new_value
        FROM {join_sql}
    ) WHERE old_value IS DISTINCT FROM new_value"""


SUMMARY_CHANGES_BEFORE_AFTER = f"SELECT * {_changes_sql(SUMMARY_PAIRS, layout.SUMMARY_PAIR.keys, layout.SUMMARY_SCHEMA)}"

CLAIM_CHANGES_BEFORE_AFTER = f"""
SELECT *, CASE WHEN new_value IS NULL THEN 'nulled'
               WHEN old_value IS NULL THEN 'filled' ELSE 'changed' END AS change_kind
{_changes_sql(CLAIM_PAIRS, layout.CLAIM_PAIR.keys, layout.CLAIM_SCHEMAS["new"])}
"""
