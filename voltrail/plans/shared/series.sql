-- include history
,
-- One reading per unit and event time: that with the greatest reading_id.
series AS (
    SELECT DISTINCT ON (device_id, event_time) *
    FROM finite_history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY reading_id DESC
)
