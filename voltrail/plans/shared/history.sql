-- The readings with UTC times, and the same with NaN and infinite measures as null.
history AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at
    )
    FROM readings
),
finite_history AS (
    SELECT * REPLACE (
        if(isfinite(voltage), voltage, NULL) AS voltage,
        if(isfinite(current_amps), current_amps, NULL) AS current_amps,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(state_of_charge), state_of_charge, NULL) AS state_of_charge,
        if(isfinite(power_output), power_output, NULL) AS power_output,
        if(isfinite(frequency), frequency, NULL) AS frequency
    )
    FROM history
)
