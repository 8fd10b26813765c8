-- The rows of "usable" whose event time is later than that of all the unit's earlier arrivals.
fresh AS (
    SELECT *
    FROM usable
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY device_id ORDER BY received_at, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
