"""DuckDB SQL equivalents of the profiling jobs."""

from pyspark.sql.types import StructType

from twinledger import layout
from twinledger.jobs.common_sql import (
    TOTAL_PAID,
    unpivot_columns,
    money,
    pct,
    is_valid_date,
    union,
)

_SCHEMAS = {
    **dict.fromkeys(layout.SUMMARY_TABLES.values(), layout.SUMMARY_SCHEMA),
    **{
        table: layout.CLAIM_SCHEMAS[side] for side, table in layout.CLAIM_TABLES.items()
    },
}


def _unpivot_table_sql(table: str, schema: StructType) -> str:
    """Build a query that unpivots a table to one row per cell, with values cast to strings."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    cast_exprs = ", ".join(
        f"{money(name) if data_type == 'double' else name}::VARCHAR"
        for name, data_type in column_types.items()
    )
    return f"""SELECT '{table}' AS table_name, * FROM (
        SELECT unnest({list(column_types)}) AS column_name, unnest(range(1, {len(column_types) + 1}))::INT AS ordinal,
            unnest({list(column_types.values())}) AS data_type
    ) LEFT JOIN (
        SELECT unnest({list(column_types)}) AS column_name, unnest([{cast_exprs}]) AS value_text, 1 AS cell FROM {table}
    ) USING (column_name)"""


_CELLS = union(_unpivot_table_sql(table, schema) for table, schema in _SCHEMAS.items())

PROFILE_TABLES = f"""
SELECT table_name, column_name, ordinal, data_type, count(cell) AS row_count,
    count(cell) - count(value_text) AS null_count, {pct("null_count", "row_count", 2)} AS null_pct,
    count(DISTINCT value_text) AS distinct_count, min(x) AS min_value, max(x) AS max_value, favg(x) AS mean_value,
    CASE WHEN null_pct > 80 THEN 'fail' WHEN null_pct > 50 THEN 'warn' ELSE 'ok' END AS null_severity,
    distinct_count = 1 AS is_constant
FROM (SELECT *, CASE WHEN data_type <> 'string' THEN value_text::DOUBLE END AS x FROM ({_CELLS}))
GROUP BY table_name, column_name, ordinal, data_type
"""

PROFILE_TOP_VALUES = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value_text)::INT AS place,
    value_text, count(*) AS row_count
FROM ({_CELLS}) WHERE value_text IS NOT NULL GROUP BY table_name, column_name, value_text
QUALIFY place <= 10 AND count(*) OVER (PARTITION BY table_name, column_name) <= 30
"""

_ANOMALIES = [
    *(
        ("negative_payment", "beneficiary_summary", column, "high", f"{column} < 0")
        for column in layout.SUMMARY_AMOUNTS
    ),
    (
        "future_birth_date",
        "beneficiary_summary",
        "bene_birth_dt",
        "high",
        "bene_birth_dt > 20250101",
    ),
    (
        "invalid_sex_code",
        "beneficiary_summary",
        "bene_sex_ident_cd",
        "medium",
        "bene_sex_ident_cd NOT IN (1, 2)",
    ),
    (
        "zero_total_payment",
        "carrier_claims",
        "line_nch_pmt_amt_*",
        "medium",
        f"{TOTAL_PAID} <= 0",
    ),
]
DETECT_ANOMALIES = union(
    f"""SELECT '{anomaly_type}' AS anomaly_type, '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        '{severity}' AS severity FROM {table} WHERE {condition} HAVING count(*) > 0"""
    for anomaly_type, table, column, severity, condition in _ANOMALIES
)

_RANGES = {
    **{column: f"{column} NOT BETWEEN 0 AND 12" for column in layout.COVERAGE_MONTHS},
    "sp_state_code": "sp_state_code NOT BETWEEN 1 AND 56",
    "bene_esrd_ind": "false",
}
VALUE_DISTRIBUTIONS = union(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value_text, count(*) AS row_count,
        coalesce({out_of_range_expr}, false) AS out_of_range FROM beneficiary_summary GROUP BY {column}"""
    for column, out_of_range_expr in _RANGES.items()
)

DUPLICATE_KEYS = union(
    f"""SELECT '{table}' AS table_name, {id_column}::VARCHAR AS record_id, {year_expr}::INT AS summary_year,
        sum(n)::BIGINT AS copies, count(*) AS versions
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) WHERE {id_column} IS NOT NULL GROUP BY ALL HAVING sum(n) > 1"""
    for tables, id_column, year_expr in (
        (layout.SUMMARY_TABLES, "desynpuf_id", "summary_year"),
        (layout.CLAIM_TABLES, "clm_id", "NULL"),
    )
    for table in tables.values()
)

_DATES = union(
    f"SELECT '{table}' AS table_name, {unpivot_columns(columns, '{0}', 'date_value')} FROM {table}"
    for tables, columns in (
        (layout.SUMMARY_TABLES, layout.SUMMARY_DATES),
        (layout.CLAIM_TABLES, layout.CLAIM_DATES),
    )
    for table in tables.values()
)
INVALID_DATES = f"""
SELECT *, CASE WHEN date_value NOT BETWEEN 10000000 AND 99999999 THEN 'not_eight_digits'
               WHEN date_value // 100 % 100 NOT BETWEEN 1 AND 12 THEN 'bad_month' ELSE 'bad_day' END AS reason,
    count(*) AS row_count
FROM ({_DATES})
WHERE date_value IS NOT NULL AND NOT {is_valid_date("date_value")} AND (column_name, date_value) <> ('bene_death_dt', 0)
GROUP BY ALL
"""
