WITH
-- include history
,
valid AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           device_id,
           if(voltage BETWEEN 360 AND 400, voltage, NULL) AS voltage,
           if(current_amps BETWEEN 10 AND 20, current_amps, NULL) AS current_amps,
           if(temperature BETWEEN 20 AND 45, temperature, NULL) AS temperature,
           if(state_of_charge BETWEEN 10 AND 100, state_of_charge, NULL) AS state_of_charge,
           if(power_output BETWEEN 4500 AND 6000, power_output, NULL) AS power_output,
           if(frequency BETWEEN 59.9 AND 60.2, frequency, NULL) AS frequency
    FROM finite_history
    WHERE device_id IS NOT NULL
),
sides AS (
    SELECT *
    FROM valid UNPIVOT INCLUDE NULLS (
        value FOR name
        IN (voltage, current_amps, temperature, state_of_charge, power_output, frequency)
    )
)
SELECT a.device_id,
       a.name AS measure_a,
       b.name AS measure_b,
       count(a.value + b.value) AS pair_count,
       CASE
           WHEN pair_count >= 3
                AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
                AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
           THEN corr(a.value, b.value)
       END AS correlation
FROM sides AS a JOIN sides AS b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY a.device_id, a.name, b.name
