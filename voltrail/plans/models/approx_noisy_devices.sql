WITH
-- include history
,
reports AS (
    SELECT event_time::DATE AS event_day, device_id, unnest(list_distinct(alerts)) AS alert_name
    FROM history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT *,
       count(*) AS estimated_reports,
       (sum(count(*)) OVER (PARTITION BY event_day))::BIGINT AS day_reports
FROM reports
GROUP BY event_day, device_id, alert_name
QUALIFY estimated_reports * 10000 >= day_reports * 75
