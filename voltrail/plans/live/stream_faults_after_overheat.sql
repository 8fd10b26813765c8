WITH
-- include history
,
faults AS (
    SELECT DISTINCT reading_id, device_id, event_time AS fault_time
    FROM history
    WHERE status = 'fault'
),
hot AS (
    SELECT device_id, event_time AS hot_time, arg_max(temperature, reading_id) AS hot_temperature
    FROM finite_history
    WHERE status = 'operational' AND temperature > 35
    GROUP BY ALL
)
SELECT faults.*, hot_time, hot_temperature
FROM faults ASOF JOIN hot ON faults.device_id = hot.device_id AND fault_time > hot_time
WHERE fault_time <= hot_time + INTERVAL 5 MINUTES
