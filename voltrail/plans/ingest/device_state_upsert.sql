WITH
-- include history
,
-- include decoded_messages
,
candidates AS (
    SELECT *, 'history' AS origin FROM history
    UNION ALL BY NAME
    SELECT *, 'stream' AS origin FROM decoded
)
SELECT DISTINCT ON (device_id)
       device_id, event_time, voltage, current_amps, temperature, state_of_charge, power_output,
       frequency, status, alerts, origin
FROM candidates
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
ORDER BY event_time DESC, origin = 'history', reading_id DESC, partition_id DESC, msg_offset DESC
