WITH
-- include measure_values
SELECT device_id,
       time_bucket(INTERVAL 15 MINUTES, event_time) AS bucket_start,
       measure_name,
       count(value) AS value_count,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value
FROM measure_values
WHERE event_time IS NOT NULL
GROUP BY ALL
