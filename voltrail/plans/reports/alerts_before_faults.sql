WITH
-- include series
,
onsets AS (
    SELECT device_id, event_time AS onset_time
    FROM series
    QUALIFY status = 'fault'
        AND lag(status) OVER (PARTITION BY device_id ORDER BY event_time) IS DISTINCT FROM 'fault'
)
SELECT onsets.device_id,
       onset_time,
       count(reading_id) AS reading_count,
       max(temperature) AS max_temperature,
       min(voltage) AS min_voltage,
       max(current_amps) AS max_current,
       list_sort(list_distinct(flatten(list(coalesce(alerts, []))))) AS alert_names
FROM onsets
LEFT JOIN series
  ON series.device_id = onsets.device_id
 AND event_time >= onset_time - INTERVAL 10 MINUTES AND event_time < onset_time
GROUP BY ALL
