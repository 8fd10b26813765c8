WITH
-- include message_texts
,
sources AS (
    SELECT 'telemetry_messages' AS source_name, text FROM texts
    UNION ALL
    SELECT 'quoted_lines', line_text FROM quoted_lines
),
objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS object_count
    FROM sources
    WHERE regexp_matches(text, '^\s*\{') AND json_valid(text)
)
SELECT source_name,
       field.key AS field_name,
       CASE
           WHEN field.type = 'VARCHAR' THEN 'string'
           WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(field.type)
       END AS json_type,
       count(*) AS payload_count,
       count(*) / any_value(object_count) AS payload_share,
       field.key IN (
           'device_id', 'timestamp', 'voltage', 'current', 'temperature', 'state_of_charge',
           'power_output', 'frequency', 'status', 'alerts'
       ) AS declared
FROM objects, LATERAL json_each(text) AS field
GROUP BY ALL
