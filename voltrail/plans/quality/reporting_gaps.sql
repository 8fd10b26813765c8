WITH
-- include history
,
times AS (
    SELECT DISTINCT device_id, event_time
    FROM history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
),
steps AS (
    SELECT *, lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS next_time,
           max(event_time) OVER () AS history_end
    FROM times
)
SELECT device_id,
       event_time AS gap_start,
       coalesce(next_time, history_end) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       next_time IS NULL AS ongoing
FROM steps
WHERE gap_seconds > 300
