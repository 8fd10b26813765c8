WITH
-- include series
,
marked AS (
    SELECT *,
           lag(temperature) OVER in_order > 35
               AND lag(event_time) OVER in_order >= event_time - INTERVAL 5 MINUTES AS continues
    FROM series
    WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
hot AS (
    SELECT *,
           max(if(continues, NULL, event_time)) OVER (PARTITION BY device_id ORDER BY event_time)
               AS start_time
    FROM marked
    WHERE temperature > 35
)
SELECT device_id,
       start_time,
       max(event_time) AS end_time,
       count(*) AS reading_count,
       max(temperature) AS peak_temperature,
       first(event_time ORDER BY temperature DESC, event_time) AS peak_time,
       avg(temperature) AS mean_temperature
FROM hot
GROUP BY ALL
