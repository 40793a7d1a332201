"""DuckDB reference queries over views of the corpus tables, for the jobs that can be expressed in plain SQL."""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_boilerplate
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
), cleaned AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_boilerplate), '') AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to, 'ok' AS status
FROM referring
"""
