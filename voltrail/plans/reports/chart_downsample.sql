WITH
-- include series
SELECT device_id, event_time, temperature,
       row_number() OVER (same_hour ORDER BY event_time) = 1 AS is_first,
       row_number() OVER (same_hour ORDER BY event_time DESC) = 1 AS is_last,
       row_number() OVER (same_hour ORDER BY temperature, event_time) = 1 AS is_min,
       row_number() OVER (same_hour ORDER BY temperature DESC, event_time) = 1 AS is_max
FROM series
WHERE temperature IS NOT NULL
WINDOW same_hour AS (PARTITION BY device_id, date_trunc('hour', event_time))
QUALIFY is_first OR is_last OR is_min OR is_max
