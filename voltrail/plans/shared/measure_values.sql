-- include history
,
-- Six rows per reading, one for each measure.
measure_values AS (
    SELECT *
    FROM finite_history UNPIVOT INCLUDE NULLS (
        value FOR measure_name
        IN (voltage, current_amps, temperature, state_of_charge, power_output, frequency)
    )
)
