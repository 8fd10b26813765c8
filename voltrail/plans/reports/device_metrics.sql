WITH
-- include measure_values
SELECT device_id,
       measure_name,
       count(*) AS reading_count,
       count(value) AS value_count,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value
FROM measure_values
GROUP BY ALL
