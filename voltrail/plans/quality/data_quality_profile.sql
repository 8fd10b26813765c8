WITH
-- include history
,
-- Parquet statistics leave NaN out, so DuckDB may take a range check for granted without isfinite.
checks AS (
    SELECT received_at::DATE AS received_day,
           device_id <> '' AS device_id,
           event_time BETWEEN received_at - INTERVAL 7 DAYS AND received_at AS event_time,
           isfinite(voltage) AND voltage BETWEEN 360 AND 400 AS voltage,
           isfinite(current_amps) AND current_amps BETWEEN 10 AND 20 AS current_amps,
           isfinite(temperature) AND temperature BETWEEN 20 AND 45 AS temperature,
           isfinite(state_of_charge) AND state_of_charge BETWEEN 10 AND 100 AS state_of_charge,
           isfinite(power_output) AND power_output BETWEEN 4500 AND 6000 AS power_output,
           isfinite(frequency) AND frequency BETWEEN 59.9 AND 60.2 AS frequency,
           status IN ('operational', 'maintenance', 'fault') AS status,
           len(alerts) = len(list_filter(alerts, lambda name: name IN (
               'temperature_high', 'low_voltage', 'over_current', 'battery_depleted'
           ))) AS alerts
    FROM history
)
SELECT received_day,
       column_name,
       count(*) AS row_count,
       count(*) FILTER (is_valid IS NULL) AS null_count,
       count(*) FILTER (NOT is_valid) AS invalid_count
FROM checks UNPIVOT INCLUDE NULLS (
    is_valid FOR column_name IN (
        device_id, event_time, voltage, current_amps, temperature, state_of_charge, power_output,
        frequency, status, alerts
    )
)
GROUP BY ALL
