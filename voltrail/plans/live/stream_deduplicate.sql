WITH
-- include history
SELECT *
FROM history
QUALIFY row_number() OVER (
    PARTITION BY device_id, event_time, if(device_id IS NULL OR event_time IS NULL, reading_id, 0)
    ORDER BY received_at, reading_id
) = 1
