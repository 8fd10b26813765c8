WITH
-- include series
,
pairs AS (
    SELECT device_id, event_time, status, temperature, state_of_charge, power_output,
           lead(event_time) OVER in_order AS next_time,
           lead(temperature) OVER in_order - temperature AS temperature_change,
           lead(state_of_charge) OVER in_order - state_of_charge AS charge_change,
           lead(power_output) OVER in_order - power_output AS power_change,
           date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS grid_time
    FROM series
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
bridged AS (
    SELECT *,
           (epoch_us(grid_time) - epoch_us(event_time))
               / (epoch_us(next_time) - epoch_us(event_time)) AS progress
    FROM pairs
    WHERE grid_time > event_time AND grid_time < next_time
      AND next_time <= event_time + INTERVAL 5 MINUTES
)
SELECT device_id, grid_time, temperature, state_of_charge, power_output, status,
       false AS interpolated
FROM pairs
WHERE grid_time = event_time
UNION ALL
SELECT device_id, grid_time,
       temperature + temperature_change * progress,
       state_of_charge + charge_change * progress,
       power_output + power_change * progress,
       status, true
FROM bridged
