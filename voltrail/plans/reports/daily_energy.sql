WITH
-- include series
,
intervals AS (
    SELECT device_id,
           event_time::DATE AS event_day,
           (epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time)) / 1e6 AS seconds,
           (power_output + lead(power_output) OVER in_order) / 2 AS watts
    FROM series
    WHERE power_output IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id,
       event_day,
       count(*) AS interval_count,
       sum(seconds) AS covered_seconds,
       sum(watts * seconds) / 3.6e6 AS energy_kwh,
       sum(watts * seconds) / sum(seconds) AS mean_power
FROM intervals
WHERE seconds <= 300
GROUP BY ALL
