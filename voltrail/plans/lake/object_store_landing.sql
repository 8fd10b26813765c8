WITH
-- include both_topics
SELECT stage,
       event_time::DATE AS event_day,
       count(*) AS reading_count,
       count(DISTINCT device_id) AS device_count,
       avg(temperature) AS mean_temperature
FROM decoded
JOIN (VALUES ('interrupted', 1), ('recovered', 2), ('final', 3)) AS stages(stage, batches)
  ON batches > (received_at >= '2025-01-05')::INT + (received_at >= '2025-01-06')::INT
WHERE decodable AND source_name = 'telemetry_messages'
GROUP BY ALL
