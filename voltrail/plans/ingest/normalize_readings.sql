WITH
-- include decoded_messages
SELECT partition_id, msg_offset, decodable, device_id, event_time, voltage, current_amps,
       temperature, state_of_charge, power_output, frequency, status, alerts,
       if(decodable, NULL, text) AS raw_text
FROM decoded
