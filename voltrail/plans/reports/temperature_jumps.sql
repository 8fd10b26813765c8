WITH
-- include series
SELECT device_id,
       event_time,
       lag(event_time) OVER in_order AS previous_time,
       temperature,
       round(temperature - lag(temperature) OVER in_order, 6) AS rise
FROM series
WHERE temperature IS NOT NULL
WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
QUALIFY rise > 3 AND previous_time >= event_time - INTERVAL 2 MINUTES
