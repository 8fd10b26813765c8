WITH
-- include history
,
daily AS (
    SELECT event_time::DATE AS event_day,
           device_id,
           count(DISTINCT date_trunc('minute', event_time)) AS hot_minutes,
           max(temperature) AS peak_temperature
    FROM finite_history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature > 35
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (
           PARTITION BY event_day ORDER BY hot_minutes DESC, peak_temperature DESC, device_id
       )::INTEGER AS day_rank,
       device_id, hot_minutes, peak_temperature
FROM daily
QUALIFY day_rank <= 10
