WITH
-- include measure_values
,
-- include breaches
,
detections AS (
    SELECT DISTINCT reading_id, device_id, alert_name, true AS detected
    FROM breaches
    WHERE alert_name IS NOT NULL
),
reports AS (
    SELECT DISTINCT reading_id, device_id, unnest(list_distinct(alerts)) AS alert_name,
           true AS reported
    FROM history
)
SELECT coalesce(reports.device_id, detections.device_id) AS device_id,
       alert_name,
       count(*) FILTER (reported AND detected) AS agreed,
       count(*) FILTER (detected IS NULL) AS reported_only,
       count(*) FILTER (reported IS NULL) AS detected_only
FROM reports FULL JOIN detections USING (reading_id, alert_name)
GROUP BY ALL
