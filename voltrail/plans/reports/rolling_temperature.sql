WITH
-- include series
SELECT device_id,
       event_time,
       count(temperature) OVER span AS value_count,
       avg(temperature) OVER span AS mean_temperature,
       min(temperature) OVER span AS min_temperature,
       max(temperature) OVER span AS max_temperature
FROM series
WINDOW span AS (PARTITION BY device_id ORDER BY event_time RANGE INTERVAL 10 MINUTES PRECEDING)
