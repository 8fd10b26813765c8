WITH
-- include decoded_messages
SELECT partition_id, msg_offset,
       CASE
           WHEN NOT decodable THEN 'undecodable'
           WHEN device_id IS NULL OR device_id = '' THEN 'no_device'
           WHEN event_time IS NULL THEN 'no_time'
           WHEN list_count([
               voltage, current_amps, temperature, state_of_charge, power_output, frequency
           ]) < 6 THEN 'missing_measure'
           WHEN voltage NOT BETWEEN 360 AND 400
                OR current_amps NOT BETWEEN 10 AND 20
                OR temperature NOT BETWEEN 20 AND 45
                OR state_of_charge NOT BETWEEN 10 AND 100
                OR power_output NOT BETWEEN 4500 AND 6000
                OR frequency NOT BETWEEN 59.9 AND 60.2 THEN 'out_of_range'
           WHEN status IN ('operational', 'maintenance', 'fault') THEN 'accepted'
           ELSE 'bad_status'
       END AS verdict
FROM decoded
