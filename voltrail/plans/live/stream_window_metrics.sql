WITH
-- include history
,
delivered AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
           (received_at >= '2024-12-31')::INTEGER + (received_at >= '2025-01-03')::INTEGER
               AS delivery
    FROM finite_history
),
in_time AS (
    SELECT *
    FROM delivered
    QUALIFY coalesce(window_start + INTERVAL 15 MINUTES > max(event_time) OVER (
        ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT device_id,
       window_start,
       count(*) AS reading_count,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature,
       avg(power_output) AS mean_power
FROM in_time
WHERE window_start + INTERVAL 15 MINUTES <= (SELECT max(event_time) FROM history)
GROUP BY ALL
