WITH
-- include series
,
measure_values AS (
    SELECT *
    FROM series UNPIVOT (
        value FOR measure_name
        IN (voltage, current_amps, temperature, state_of_charge, power_output, frequency)
    )
    WHERE status = 'operational'
),
-- include breaches
,
onsets AS (
    SELECT device_id, event_time AS onset
    FROM series
    QUALIFY status = 'fault'
        AND lag(status) OVER (PARTITION BY device_id ORDER BY event_time) IS DISTINCT FROM 'fault'
),
pairs AS (
    SELECT rule_id, device_id, event_time, onset
    FROM breaches JOIN onsets USING (device_id)
    WHERE onset > event_time AND onset <= event_time + INTERVAL 10 MINUTES
),
leads AS (
    SELECT rule_id, (epoch_us(onset) - epoch_us(min(event_time))) / 1e6 AS seconds_ahead
    FROM pairs
    GROUP BY rule_id, device_id, onset
)
SELECT rule_id, alert_name,
       (SELECT count(*) FROM breaches WHERE rule_id = rules.rule_id) AS warning_count,
       (SELECT count(DISTINCT (device_id, event_time)) FROM pairs WHERE rule_id = rules.rule_id)
           AS confirmed_count,
       (SELECT count(*) FROM onsets) AS onset_count,
       (SELECT count(*) FROM leads WHERE rule_id = rules.rule_id) AS foretold_count,
       (SELECT avg(seconds_ahead) FROM leads WHERE rule_id = rules.rule_id) AS mean_lead_seconds
FROM alert_rules AS rules
