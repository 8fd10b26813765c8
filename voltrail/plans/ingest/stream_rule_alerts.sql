WITH
-- include decoded_messages
,
measure_values AS (
    UNPIVOT decoded
    ON voltage, current_amps, temperature, state_of_charge, power_output, frequency
    INTO NAME measure_name VALUE value
),
-- include breaches
SELECT partition_id, msg_offset, rule_id, alert_name, device_id, event_time, value AS observed
FROM breaches
