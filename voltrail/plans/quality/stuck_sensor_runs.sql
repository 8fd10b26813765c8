WITH
-- include series
,
marked AS (
    SELECT device_id, measure_name, event_time, value,
           lag(value) OVER in_order = value
               AND lag(event_time) OVER in_order >= event_time - INTERVAL 5 MINUTES AS continues
    FROM series UNPIVOT INCLUDE NULLS (
        value FOR measure_name IN (voltage, current_amps, power_output)
    )
    WINDOW in_order AS (PARTITION BY device_id, measure_name ORDER BY event_time)
),
assigned AS (
    SELECT *,
           max(if(continues, NULL, event_time)) OVER (
               PARTITION BY device_id, measure_name ORDER BY event_time
           ) AS start_time
    FROM marked
)
SELECT device_id,
       measure_name,
       start_time,
       max(event_time) AS end_time,
       any_value(value) AS stuck_value,
       count(*) AS reading_count
FROM assigned
GROUP BY ALL
HAVING reading_count >= 10
