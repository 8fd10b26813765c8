WITH
-- include history
SELECT if(coalesce(event_time, received_at) < '2025-01-02 12:00:00', 'archive', 'recent') AS tier,
       coalesce(event_time, received_at)::DATE AS data_day,
       count(*) AS row_count,
       count(DISTINCT device_id) AS device_count,
       min(reading_id) AS min_reading_id,
       max(reading_id) AS max_reading_id
FROM history
GROUP BY ALL
