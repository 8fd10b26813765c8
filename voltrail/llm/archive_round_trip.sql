-- DuckDB SQL that states the result from the pages, without any archive.
WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INTEGER + 1]
           FOR n IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to,
       NULL::VARCHAR AS error
FROM payloads
