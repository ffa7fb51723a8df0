WITH captures AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       IF(payload_bytes >= 1000 AND page_id != original, 'revisit', 'response') AS record_type,
       IF(record_type = 'revisit', original, NULL) AS refers_to
FROM captures
