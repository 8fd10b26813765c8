WITH
-- include decoded_messages
SELECT device_id,
       coalesce(strftime(event_time, '%Y-%m-%d'), '') AS event_day,
       count(*)::VARCHAR AS reading_count,
       (count(*) FILTER (temperature > 35))::VARCHAR AS hot_count,
       (count(*) FILTER (status = 'fault'))::VARCHAR AS fault_count,
       (count(*) FILTER (len(alerts) > 0))::VARCHAR AS alerting_count
FROM decoded
WHERE device_id IS NOT NULL
GROUP BY ALL
