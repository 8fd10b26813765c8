WITH
-- include history
,
reports AS (
    SELECT device_id, event_time,
           count(*) OVER (PARTITION BY device_id) AS device_rows,
           unnest(list_distinct(alerts)) AS alert_name
    FROM history
)
SELECT device_id,
       alert_name,
       count(*) AS reading_count,
       count(*) / any_value(device_rows) AS reading_share,
       min(event_time) AS first_time,
       max(event_time) AS last_time
FROM reports
GROUP BY ALL
