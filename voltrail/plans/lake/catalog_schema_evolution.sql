WITH
-- include both_topics
,
extended AS (
    SELECT *,
           if(received_at >= '2025-01-05 12:00:00', payload, NULL) AS newer,
           newer ->> '$.rack.temperature' AS rack
    FROM decoded
    WHERE decodable AND source_name = 'telemetry_messages'
)
SELECT partition_id, msg_offset, device_id, event_time, temperature,
       if(json_type(newer, '$.firmware') = 'VARCHAR', newer ->> 'firmware', NULL) AS firmware,
       CASE
           WHEN regexp_full_match(rack, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(try_cast(rack AS DOUBLE))
           THEN try_cast(rack AS DOUBLE)
       END AS rack_temperature
FROM extended
