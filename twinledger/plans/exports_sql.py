"""DuckDB SQL equivalents of the exported tables and their audit counts."""

from twinledger.jobs.common_sql import union
from twinledger.jobs.discrepancies_sql import DISCREPANCY_DETAIL
from twinledger.jobs.matching_sql import MATCH_BENEFICIARIES, MATCH_CLAIMS
from twinledger.jobs.reconciliation_sql import FINANCIAL_RECONCILIATION

ANALYSIS_TABLES = {
    "match_beneficiaries": MATCH_BENEFICIARIES,
    "match_claims": MATCH_CLAIMS,
    "discrepancy_detail": DISCREPANCY_DETAIL,
    "financial_reconciliation": FINANCIAL_RECONCILIATION,
}

EXPORT_ANALYSIS_TABLES = union(
    f"""SELECT '{name}' AS table_name, unnest(['csv', 'parquet']) AS file_format, count(*) AS row_count,
        count(DISTINCT {"clm_id" if name == "match_claims" else "desynpuf_id"}) AS distinct_ids FROM ({query})"""
    for name, query in ANALYSIS_TABLES.items()
)
