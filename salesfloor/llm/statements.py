"""Reference implementations of selected corpus queries in DuckDB SQL, used by the tests."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
shared AS (
    SELECT line_key, max(doc_id) AS holder FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> holder) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(holder, doc_id)),
                       '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (line_key)
GROUP BY doc_id
"""

EXACT_COPIES = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM spaced
WINDOW same AS (PARTITION BY text)
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY digest), page_id), NULL)
              AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, digest AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(nullif(url, ''), 'about:blank').replace(' ', '%20').replace(chr(9), '%09')
           .replace(chr(13), '%0D').replace(chr(10), '%0A') AS url
FROM referring
"""
