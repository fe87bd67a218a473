"""DuckDB SQL for the results of the run scenarios."""

from twinledger import layout
from twinledger.jobs.common_sql import union
from twinledger.jobs.comparison_sql import COMPARE_SYSTEMS
from twinledger.jobs.discrepancies_sql import DISCREPANCY_BY_YEAR
from twinledger.jobs.ingest_sql import INGEST_BENEFICIARY_FILES, INGEST_CLAIM_FILES
from twinledger.jobs.intake_sql import RECEIVE_DELIVERIES, SCHEMA_GATE
from twinledger.jobs.matching_sql import MATCH_RATES
from twinledger.jobs.profiling_sql import DETECT_ANOMALIES
from twinledger.jobs.validation_sql import VALIDATE_OLD_SYSTEM
from twinledger.plans.exports_sql import ANALYSIS_TABLES


def _loaded_tables_cte(sides: list[str]) -> str:
    """Build a WITH clause that defines the four system tables from the accepted deliveries."""
    side_filter = "WHERE line_id IN (FROM admitted_lines) AND side ="
    return f"""WITH admitted AS MATERIALIZED (
        SELECT delivery FROM ({RECEIVE_DELIVERIES}) WHERE status <> 'halted' EXCEPT
        SELECT delivery FROM ({SCHEMA_GATE}) JOIN delivery_files USING (file_id) WHERE NOT is_valid AND side IN {sides}
    ),
    admitted_lines AS (SELECT line_id FROM delivery_lines JOIN delivery_files USING (file_id) NATURAL JOIN admitted),
    summaries AS MATERIALIZED ({INGEST_BENEFICIARY_FILES}),
    claims AS MATERIALIZED ({INGEST_CLAIM_FILES}),
    beneficiary_summary AS MATERIALIZED (FROM summaries {side_filter} 'old'),
    new_beneficiary_summary AS MATERIALIZED (FROM summaries {side_filter} 'new'),
    carrier_claims AS MATERIALIZED (
        SELECT * REPLACE (try_cast(clm_id AS BIGINT) AS clm_id) FROM claims {side_filter} 'old'
    ),
    new_carrier_claims AS MATERIALIZED (FROM claims {side_filter} 'new')"""


_STORED_TABLES = {
    **{table: f"FROM {table}" for table in layout.SYSTEM_TABLES},
    **ANALYSIS_TABLES,
}
FULL_COMPARISON_RUN = _loaded_tables_cte(["old", "new"]) + union(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _STORED_TABLES.items()
)

OLD_SYSTEM_ONLY_RUN = f"""{_loaded_tables_cte(["old"])}
SELECT (SELECT count(*) FROM admitted) AS deliveries_loaded,
    (SELECT count(*) FROM beneficiary_summary) AS summary_rows,
    (SELECT count(*) FROM carrier_claims) AS claim_rows,
    (SELECT count(DISTINCT summary_year) FROM beneficiary_summary) AS summary_years,
    (SELECT count(*) FROM ({DETECT_ANOMALIES})) AS anomalies,
    (SELECT count(*) FROM ({VALIDATE_OLD_SYSTEM}) WHERE NOT passed) AS failed_checks,
    0::BIGINT AS comparison_checks
"""

RERUN_FROM_STORED_TABLES = f"""
WITH rates AS MATERIALIZED ({MATCH_RATES})
SELECT s.old_rows AS summary_rows, c.old_rows AS claim_rows, s.match_rate AS beneficiary_match_rate,
    c.match_rate AS claim_match_rate, mismatched AS mismatched_summaries, dollar_impact,
    (SELECT count(*) FROM ({VALIDATE_OLD_SYSTEM}) WHERE NOT passed) AS failed_checks,
    (SELECT count(*) FROM ({COMPARE_SYSTEMS}) WHERE metric_value <> 0) AS comparisons_with_findings
FROM rates s, rates c, ({DISCREPANCY_BY_YEAR})
WHERE s.table_pair = 'beneficiary_summary' AND c.table_pair = 'carrier_claims' AND summary_year IS NULL
"""

RESUME_STOPPED_RUN = union(
    f"""SELECT '{name}' AS table_name, {2 if name == "discrepancy_detail" else 1} AS written_in_attempt,
        count(*) AS row_count FROM ({query})"""
    for name, query in ANALYSIS_TABLES.items()
)
