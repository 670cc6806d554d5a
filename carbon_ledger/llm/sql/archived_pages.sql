-- The record that each page gets: of equal payloads of 1,000 bytes or more, only the last page's is stored.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(target IS NULL, 'response', 'revisit') AS record_type,
       target AS refers_to
FROM referred
