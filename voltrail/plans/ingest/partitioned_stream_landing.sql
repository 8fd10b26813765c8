WITH
-- include decoded_messages
SELECT device_id, event_time, voltage, current_amps, temperature, state_of_charge, power_output,
       frequency, status, alerts,
       strftime(event_time, '%Y') AS year,
       strftime(event_time, '%m') AS month,
       strftime(event_time, '%d') AS day,
       strftime(event_time, '%H') AS hour,
       strftime(event_time, '%M') AS minute,
       strftime(event_time, '%S') AS second
FROM decoded
WHERE decodable
