WITH
-- include history
SELECT DISTINCT ON (device_id)
       device_id, event_time, voltage, current_amps, temperature, state_of_charge, power_output,
       frequency, status, alerts, reading_id,
       count(*) OVER (PARTITION BY device_id) AS rows_seen
FROM history
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
ORDER BY event_time DESC, reading_id DESC
