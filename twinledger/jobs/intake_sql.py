"""DuckDB SQL equivalents of the intake jobs."""

from twinledger import layout
from twinledger.jobs.common_sql import divide_half_up


def split_csv_fields(line_expr: str) -> str:
    """Build SQL that splits a CSV line into fields and unquotes them. Assumes all quotes are closed."""
    return rf"""list_transform(regexp_extract_all({line_expr} || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
        lambda f: if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), f))"""


FILES = rf"""(
    SELECT *, CASE WHEN header <> '' THEN {split_csv_fields("header")} ELSE [] END AS names,
        suffix(file_name, '.csv') AS is_csv,
        (SELECT count(*) FROM delivery_lines l WHERE l.file_id = f.file_id) AS line_count
    FROM (SELECT *, regexp_replace(try(decode(header_line)), '^\x{{FEFF}}|\r$', '', 'g') AS header
          FROM delivery_files) f
)"""

RECEIVE_DELIVERIES = f"""
SELECT delivery,
    count(*) FILTER (side = 'old' AND is_csv AND contains(file_name, 'Beneficiary')) AS old_summary_files,
    count(*) FILTER (side = 'old' AND is_csv AND contains(file_name, 'Carrier')) AS old_claim_files,
    count(*) FILTER (side = 'new' AND contains(file_name, 'Beneficiary')) AS new_summary_files,
    count(*) FILTER (side = 'new' AND contains(file_name, 'Carrier')) AS new_claim_files,
    count(*) FILTER (is_csv) AS csv_files,
    coalesce(sum(line_count) FILTER (is_csv), 0)::BIGINT AS csv_lines,
    CASE WHEN old_summary_files < 3 OR old_claim_files < 2 THEN 'halted'
         WHEN count(*) FILTER (side = 'new') = 0 THEN 'old_only'
         WHEN new_summary_files = 0 OR new_claim_files = 0 THEN 'new_incomplete'
         ELSE 'complete' END AS status
FROM {FILES} GROUP BY delivery
"""

_SUMMARY_COLUMNS = [name.upper() for name in layout.SUMMARY_FILE_SCHEMA.names]
_CLAIM_COLUMNS = [
    name.upper()
    for name in (
        *layout.CLAIM_SCHEMAS["old"].names[:12],
        *layout.expand_numbered_columns(
            "hcpcs_cd", "line_prcsg_ind_cd", *layout.LINE_AMOUNTS, upto=1
        ),
    )
]

SCHEMA_GATE = f"""
WITH typed AS (
    SELECT *, CASE WHEN len(list_intersect(names, {_SUMMARY_COLUMNS})) >= 20 THEN 'beneficiary'
                   WHEN len(list_intersect(names, {_CLAIM_COLUMNS})) >= 10 THEN 'carrier_claims'
                   ELSE 'unknown' END AS file_type
    FROM {FILES} WHERE is_csv
), expecting AS (
    SELECT *, CASE file_type WHEN 'beneficiary' THEN {_SUMMARY_COLUMNS}
                             WHEN 'carrier_claims' THEN {_CLAIM_COLUMNS} ELSE names END AS expected,
        (SELECT count(*) FROM delivery_lines l WHERE l.file_id = typed.file_id AND try(decode(raw_line)) IS NULL)
            + (header_line IS NOT NULL AND header IS NULL)::INT AS bad_lines
    FROM typed
)
SELECT file_id, file_type, len(names)::INT AS header_count,
    coalesce(array_to_string(list_sort([x FOR x IN expected IF x NOT IN names]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([x FOR x IN names IF x NOT IN expected])), ','), '')
        AS extra_columns,
    bad_lines, len(names) > 0 AND bad_lines = 0 AS is_valid
FROM expecting
"""

SCHEMA_GATE_SUMMARY = f"""
SELECT delivery, count(*) FILTER (is_valid) AS valid_files, count(*) AS total_files,
    count(*) FILTER (file_type = 'beneficiary') AS beneficiary_files,
    count(*) FILTER (file_type = 'carrier_claims') AS carrier_claims_files,
    count(*) FILTER (file_type = 'unknown') AS unknown_files, bool_and(is_valid) AS passed
FROM ({SCHEMA_GATE}) JOIN delivery_files USING (file_id) GROUP BY delivery
"""

FILE_INVENTORY = f"""
SELECT file_id, delivery, side, file_name, octet_length(content) AS size_bytes,
    {divide_half_up("octet_length(content)", "1048576", 1)} AS size_mb, sha256(content) AS sha256, line_count AS row_count
FROM (
    SELECT *, unhex(concat(hex(header_line) || '0A', (
        SELECT string_agg(hex(raw_line) || '0A', '' ORDER BY line_id) FROM delivery_lines l WHERE l.file_id = f.file_id
    ))) AS content
    FROM {FILES} f WHERE is_csv
)
"""

FILE_PREVIEWS = r"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id)::INT AS place, file_name,
    regexp_replace(try(decode(raw_line)), '\r$', '') AS line
FROM delivery_lines JOIN delivery_files USING (file_id) WHERE suffix(file_name, '.csv') QUALIFY place <= 3
"""

FILE_PAIR_CHECKS = f"""
SELECT o.file_id AS old_file_id, n.file_id AS new_file_id, o.line_count AS old_rows, n.line_count AS new_rows,
    coalesce(o.line_count = n.line_count, false) AS rows_match,
    coalesce(list_has_all(o.names, n.names) AND list_has_all(n.names, o.names), false) AS headers_match
FROM {FILES} o LEFT JOIN {FILES} n
    ON n.side = 'new' AND n.delivery = o.delivery AND contains(n.file_name, o.file_name[:-5])
WHERE o.side = 'old' AND o.is_csv
QUALIFY row_number() OVER (PARTITION BY o.file_id ORDER BY n.file_id) = 1
"""
