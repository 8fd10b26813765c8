WITH
message_texts AS (
    WITH
-- include message_texts
    SELECT text FROM texts
),
texts AS (
    SELECT 'telemetry_messages' AS source_name, text FROM message_texts
    UNION ALL
    SELECT 'quoted_lines', line_text FROM quoted_lines
),
-- include decoded
,
named AS (
    SELECT *, unnest(if(list_count(alerts) > 0, list_distinct(alerts), [NULL])) AS alert_name
    FROM decoded
    WHERE decodable
)
SELECT source_name,
       event_time::DATE AS event_day,
       alert_name,
       count(*) AS record_count,
       count(DISTINCT device_id) AS device_count,
       count(*) FILTER (status = 'fault') AS fault_count,
       max(event_time) AS last_time,
       avg(temperature) AS mean_temperature
FROM named
GROUP BY ALL
