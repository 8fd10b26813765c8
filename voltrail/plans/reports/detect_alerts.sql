WITH
-- include measure_values
,
-- include breaches
SELECT DISTINCT reading_id, rule_id, alert_name, threshold, device_id, event_time, value AS observed
FROM breaches
