WITH
-- include history
,
delivered AS (
    SELECT *,
           CASE
               WHEN received_at < '2024-12-31' THEN 1
               WHEN received_at < '2025-01-03' THEN 2
               ELSE 3
           END AS delivery
    FROM finite_history
)
SELECT device_id,
       date_trunc('hour', event_time) AS hour_start,
       count(*) AS reading_count,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature,
       avg(power_output) AS mean_power,
       min(delivery) AS first_delivery,
       max(delivery) AS last_delivery
FROM delivered
WHERE event_time IS NOT NULL
GROUP BY ALL
