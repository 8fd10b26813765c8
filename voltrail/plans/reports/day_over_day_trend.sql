WITH
-- include history
,
daily AS (
    SELECT device_id, event_time::DATE AS event_day, avg(temperature) AS mean_temperature
    FROM finite_history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN 20 AND 45
    GROUP BY ALL
)
SELECT *,
       (
           SELECT avg(past.mean_temperature)
           FROM daily AS past
           WHERE past.device_id = daily.device_id AND daily.event_day - past.event_day = 1
       ) AS previous_day_mean,
       (
           SELECT avg(past.mean_temperature)
           FROM daily AS past
           WHERE past.device_id = daily.device_id
             AND daily.event_day - past.event_day BETWEEN 1 AND 7
       ) AS previous_week_mean,
       median(mean_temperature) OVER (PARTITION BY event_day) AS fleet_median
FROM daily
