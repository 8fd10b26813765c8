WITH
-- include history
,
heard AS (
    SELECT DISTINCT ON (device_id, received_at) device_id, received_at, status
    FROM history
    WHERE device_id IS NOT NULL
    ORDER BY reading_id DESC
)
SELECT device_id,
       received_at AS last_heard,
       received_at + INTERVAL 15 MINUTES AS offline_at,
       status AS last_status
FROM heard
QUALIFY offline_at < coalesce(
    lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at),
    (SELECT max(received_at) FROM history)
)
