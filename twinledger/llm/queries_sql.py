"""DuckDB versions of the corpus queries that can be expressed in plain SQL."""

# Base32 encodes every five hex digits of a digest as four characters.
WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            ((('0x' || substr(digest, 5 * (letter // 4) + 1, 5))::BIGINT >> (15 - 5 * (letter % 4))) & 31) + 1
        ]
        FOR letter IN range(32)
    ], '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM original_id, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', original_id, NULL) AS refers_to
FROM payloads
"""
