WITH
-- include history
SELECT stage,
       coalesce(event_time, received_at)::DATE AS data_day,
       count(*) AS row_count,
       count(DISTINCT device_id) AS device_count,
       avg(temperature) AS mean_temperature
FROM finite_history
JOIN (VALUES ('loaded'), ('stopped'), ('moved'), ('appended')) AS stages(stage)
  ON stage = 'appended' OR received_at < '2025-01-03'
GROUP BY ALL
