WITH
-- include history
,
usable AS (
    SELECT *
    FROM history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature)
),
-- include fresh_arrivals
,
changes AS (
    SELECT *, temperature > 35 AS firing
    FROM fresh
    WHERE temperature > 35 OR temperature <= 33
    QUALIFY firing <> lag(firing, 1, false) OVER (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, event_time, temperature,
       if(firing, 'firing', 'resolved') AS transition,
       count(*) FILTER (firing) OVER (PARTITION BY device_id ORDER BY event_time) AS incident_no
FROM changes
