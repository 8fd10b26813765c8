WITH
-- include history
,
-- include decoded_messages
,
sent AS (
    SELECT device_id, event_time, max(temperature) AS peak, true AS in_topic
    FROM decoded
    GROUP BY ALL
),
kept AS (
    SELECT device_id, event_time, max(temperature) AS peak, true AS in_store
    FROM finite_history
    GROUP BY ALL
)
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (in_store IS NULL) AS topic_only,
       count(*) FILTER (in_topic IS NULL) AS stored_only,
       count(*) FILTER (in_topic AND in_store) AS in_both,
       count(*) FILTER (in_topic AND in_store AND sent.peak IS DISTINCT FROM kept.peak) AS differing
FROM sent FULL JOIN kept USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
