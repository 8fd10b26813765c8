WITH
-- include history
SELECT *, count(*) OVER same_reading AS source_rows
FROM history
WINDOW same_reading AS (
    PARTITION BY device_id, event_time, if(device_id IS NULL OR event_time IS NULL, reading_id, 0)
)
QUALIFY row_number() OVER (same_reading ORDER BY reading_id DESC) = 1
