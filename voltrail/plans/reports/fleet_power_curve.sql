WITH
-- include series
,
reach AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS grid_time
    FROM series
),
states AS (
    SELECT DISTINCT ON (device_id, grid_time) grid_time, status, power_output, state_of_charge
    FROM reach
    WHERE grid_time >= event_time AND grid_time < event_time + INTERVAL 5 MINUTES
    ORDER BY event_time DESC
)
SELECT grid_time,
       count(*) AS online_count,
       count(*) FILTER (status = 'fault') AS fault_count,
       sum(power_output) AS total_power,
       avg(state_of_charge) AS mean_charge
FROM states
GROUP BY ALL
