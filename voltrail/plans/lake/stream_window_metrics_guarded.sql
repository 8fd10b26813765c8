WITH
-- include both_topics
,
timed AS (
    SELECT device_id, event_time, temperature, power_output,
           event_time > received_at AS ahead,
           time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
           1 + (received_at >= '2025-01-05')::INT + (received_at >= '2025-01-06')::INT AS delivery
    FROM decoded
    WHERE event_time IS NOT NULL
),
-- The start of the latest window that is closed before each delivery, and after the last.
marks AS (
    SELECT coming, max(event_time) - INTERVAL 15 MINUTES AS closed_until
    FROM timed JOIN range(2, 5) AS deliveries(coming) ON delivery < coming
    WHERE NOT ahead
    GROUP BY coming
)
SELECT device_id, window_start,
       count(*) AS reading_count,
       count(*) FILTER (ahead) AS ahead_count,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature,
       avg(power_output) AS mean_power
FROM timed LEFT JOIN marks ON coming = delivery
WHERE (window_start <= closed_until) IS NOT TRUE
  AND window_start <= (SELECT max(closed_until) FROM marks)
GROUP BY ALL
