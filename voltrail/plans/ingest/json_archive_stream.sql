WITH
-- include decoded_messages
SELECT strftime(event_time, '%Y') AS year,
       strftime(event_time, '%m') AS month,
       strftime(event_time, '%d') AS day,
       count(*) AS record_count,
       count(DISTINCT device_id) AS device_count,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       avg(temperature) AS mean_temperature,
       sum(len(alerts))::BIGINT AS alert_count
FROM decoded
WHERE decodable
GROUP BY ALL
