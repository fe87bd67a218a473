"""DuckDB SQL equivalents of the ingestion jobs."""

from pyspark.sql.types import StructType

from twinledger import layout
from twinledger.jobs.common_sql import union
from twinledger.jobs.intake_sql import FILES, split_csv_fields


def validate_lines_sql(file_filter: str, schema: StructType) -> str:
    """Build a query that parses the lines of matching files into `fields` and adds a `reason` to rejected lines."""
    invalid_conditions = []
    for field in schema:
        value_expr = f"nullif(fields[list_position(names, '{field.name.upper()}')], '')"
        data_type = field.dataType.simpleString()
        if data_type == "double":
            invalid_conditions.append(
                rf"NOT regexp_full_match({value_expr}, '-?[0-9]+(\.[0-9][0-9]?)?')"
            )
            invalid_conditions.append(
                f"{value_expr} IS NOT NULL AND isfinite(try_cast({value_expr} AS DOUBLE)) IS NOT TRUE"
            )
        elif data_type != "string":
            invalid_conditions.append(
                f"NOT regexp_full_match({value_expr}, '-?[0-9]+')"
            )
            invalid_conditions.append(
                f"{value_expr} IS NOT NULL AND try_cast({value_expr} AS {data_type}) IS NULL"
            )
    return rf"""
    SELECT *, CASE WHEN text IS NULL THEN 'invalid_utf8'
        WHEN NOT regexp_full_match(text || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') THEN 'unclosed_quote'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN {" OR ".join(invalid_conditions)} THEN 'bad_number' END AS reason
    FROM (
        SELECT *, {split_csv_fields("text")} AS fields
        FROM (SELECT *, regexp_replace(try(decode(raw_line)), '\r$', '') AS text FROM delivery_lines)
        JOIN {FILES} USING (file_id) WHERE is_csv AND 'DESYNPUF_ID' IN names AND {file_filter}
    )"""


def _cast_fields_sql(schema: StructType) -> str:
    return ", ".join(
        f"try_cast(nullif(fields[list_position(names, '{field.name.upper()}')], '')"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )


_YEAR = "regexp_extract(file_name, 'DE1_0_([0-9]{4})_Beneficiary', 1)"
SUMMARY_LINES = validate_lines_sql(f"{_YEAR} <> ''", layout.SUMMARY_FILE_SCHEMA)
CLAIM_LINES = union(
    validate_lines_sql(f"contains(file_name, 'Carrier') AND side = '{side}'", schema)
    for side, schema in layout.CLAIM_SCHEMAS.items()
)

INGEST_BENEFICIARY_FILES = f"""
SELECT line_id, side, {_cast_fields_sql(layout.SUMMARY_FILE_SCHEMA)}, {_YEAR}::INT AS summary_year
FROM ({SUMMARY_LINES}) WHERE reason IS NULL
"""

INGEST_CLAIM_FILES = f"""
SELECT line_id, side, {_cast_fields_sql(layout.CLAIM_SCHEMAS["new"])} FROM ({CLAIM_LINES}) WHERE reason IS NULL
"""

REJECTED_LINE_REASONS = f"""
SELECT file_id, file_name, reason, count(*) AS lines, min(line_id) AS first_line_id
FROM ({union([SUMMARY_LINES, CLAIM_LINES])}) WHERE reason IS NOT NULL GROUP BY ALL
"""
