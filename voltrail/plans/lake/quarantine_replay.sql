WITH
-- include both_topics
,
limits(attempt, max_voltage, max_power, min_temperature, max_temperature) AS (
    VALUES (0, 400, 6000, 20, 45), (1, 420, 6500, 20, 45), (2, 420, 6500, 10, 40)
),
judged AS (
    SELECT source_name, partition_id, msg_offset, attempt,
           CASE
               WHEN NOT decodable THEN 'undecodable'
               WHEN device_id IS NULL OR device_id = '' THEN 'no_device'
               WHEN event_time IS NULL THEN 'no_time'
               WHEN list_count([
                   voltage, current_amps, temperature, state_of_charge, power_output, frequency
               ]) < 6 THEN 'missing_measure'
               WHEN voltage NOT BETWEEN 360 AND max_voltage
                    OR current_amps NOT BETWEEN 10 AND 20
                    OR temperature NOT BETWEEN min_temperature AND max_temperature
                    OR state_of_charge NOT BETWEEN 10 AND 100
                    OR power_output NOT BETWEEN 4500 AND max_power
                    OR frequency NOT BETWEEN 59.9 AND 60.2 THEN 'out_of_range'
               WHEN status IN ('operational', 'maintenance', 'fault') THEN 'accepted'
               ELSE 'bad_status'
           END AS outcome
    FROM decoded, limits
)
SELECT source_name, partition_id, msg_offset,
       arg_min(outcome, attempt) AS first_verdict,
       if(bool_or(outcome = 'accepted'), 'accepted', arg_max(outcome, attempt)) AS verdict,
       min(attempt) FILTER (outcome = 'accepted') AS accepted_in
FROM judged
GROUP BY ALL
