WITH
-- include decoded_dumps
SELECT dump_id, record_no, false AS rejected, device_id, event_time, voltage, current_amps,
       temperature, state_of_charge, power_output, frequency, status, alerts
FROM decoded
UNION ALL BY NAME
SELECT dump_id, 0 AS record_no, true AS rejected
FROM dumps
WHERE elements IS NULL
