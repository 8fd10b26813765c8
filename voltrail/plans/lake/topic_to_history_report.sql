WITH
-- include both_topics
,
survivors AS (
    SELECT device_id, event_time, temperature, received_at, count(*) OVER same_key AS messages
    FROM decoded
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW same_key AS (PARTITION BY device_id, event_time)
    QUALIFY row_number() OVER (
        same_key ORDER BY received_at DESC, source_name DESC, partition_id DESC, msg_offset DESC
    ) = 1
),
marked AS (
    SELECT *,
           lag(temperature) OVER in_order > 35
               AND lag(event_time) OVER in_order >= event_time - INTERVAL 5 MINUTES AS continues
    FROM survivors
    WINDOW in_order AS (PARTITION BY device_id, temperature IS NULL ORDER BY event_time)
)
SELECT device_id,
       event_time::DATE AS event_day,
       sum(messages)::BIGINT AS message_count,
       count(*) AS reading_count,
       max(received_at) AS last_received,
       avg(temperature) AS mean_temperature,
       count(*) FILTER (temperature > 35 AND continues IS NOT TRUE) AS episode_count
FROM marked
GROUP BY ALL
