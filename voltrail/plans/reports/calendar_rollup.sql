WITH
-- include history
,
grains AS (
    SELECT *, unnest(['hour', 'day', 'month', 'year', 'all']) AS grain
    FROM finite_history
    WHERE event_time IS NOT NULL
)
SELECT grain,
       date_trunc(nullif(grain, 'all'), event_time) AS period_start,
       count(*) AS reading_count,
       count(DISTINCT device_id) AS device_count,
       count(*) FILTER (status = 'fault') AS fault_count,
       count(*) FILTER (temperature > 35) AS hot_count,
       avg(temperature) AS mean_temperature,
       avg(power_output) AS mean_power
FROM grains
GROUP BY ALL
