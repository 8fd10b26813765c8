WITH
-- include series
,
marked AS (
    SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY event_time) = status AS continues
    FROM series
    WHERE status IS NOT NULL
),
assigned AS (
    SELECT *,
           max(if(continues, NULL, event_time)) OVER (PARTITION BY device_id ORDER BY event_time)
               AS valid_from
    FROM marked
)
SELECT device_id,
       valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       max(event_time) AS last_seen,
       status,
       lag(status) OVER in_order AS previous_status,
       count(*) AS reading_count
FROM assigned
GROUP BY device_id, valid_from, status
WINDOW in_order AS (PARTITION BY device_id ORDER BY valid_from)
