WITH
-- include history
SELECT reading_id, device_id, event_time,
       if(isfinite(voltage * current_amps), voltage * current_amps, NULL) AS computed_power,
       if(
           isfinite(power_output / nullif(computed_power, 0)),
           power_output / nullif(computed_power, 0),
           NULL
       ) AS power_ratio,
       frequency - 60 AS frequency_deviation,
       35 - temperature AS temperature_headroom
FROM finite_history
