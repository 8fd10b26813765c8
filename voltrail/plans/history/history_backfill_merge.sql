WITH
-- include history
,
-- include decoded_dumps
,
candidates AS (
    SELECT * FROM history
    UNION ALL BY NAME
    SELECT * FROM decoded
)
SELECT device_id, event_time, voltage, current_amps, temperature, state_of_charge, power_output,
       frequency, status, alerts,
       CASE
           WHEN dump_id IS NULL THEN 'kept'
           WHEN count(reading_id) OVER same_key = 0 THEN 'inserted'
           ELSE 'replaced'
       END AS merge_action
FROM candidates
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same_key AS (PARTITION BY device_id, event_time)
QUALIFY row_number() OVER (
    same_key ORDER BY exported_at DESC NULLS LAST, dump_id DESC, record_no DESC, reading_id DESC
) = 1
