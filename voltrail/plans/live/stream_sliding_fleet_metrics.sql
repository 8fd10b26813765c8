WITH
-- include history
,
windowed AS (
    SELECT *,
           time_bucket(INTERVAL 2 MINUTES, event_time) - to_minutes(unnest([0, 2, 4, 6, 8]))
               AS window_start
    FROM finite_history
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       status,
       count(*) AS reading_count,
       count(*) FILTER (temperature > 35) AS hot_count,
       avg(temperature) AS mean_temperature,
       avg(power_output) AS mean_power,
       avg(state_of_charge) AS mean_charge
FROM windowed
GROUP BY ALL
