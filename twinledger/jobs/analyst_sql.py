"""DuckDB reference SQL for the default ad hoc preview."""

from twinledger.jobs.matching_sql import PHANTOM_CLAIMS

ADHOC_SQL_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, desynpuf_id)::INT AS place, desynpuf_id,
    count(*) AS phantom_claims, count(*) OVER () > 50 AS truncated
FROM ({PHANTOM_CLAIMS}) WHERE desynpuf_id IS NOT NULL GROUP BY desynpuf_id QUALIFY place <= 50
"""
