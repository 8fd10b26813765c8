WITH
-- include decoded_messages
SELECT unnest(['serving', 'archive']) AS store,
       device_id,
       count(*) AS reading_count,
       max(event_time) AS last_time,
       avg(temperature) AS mean_temperature,
       sum(len(alerts))::BIGINT AS alert_count
FROM decoded
WHERE decodable
GROUP BY device_id
