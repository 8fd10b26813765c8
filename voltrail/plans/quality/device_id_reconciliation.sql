WITH
-- include message_texts
,
sources AS (
    SELECT 'message' AS source, if(json_valid(text), text, NULL) AS payload FROM texts
    UNION ALL
    SELECT 'line', if(json_valid(line_text), line_text, NULL) FROM quoted_lines
),
uses AS (
    SELECT 'stored' AS source, device_id FROM readings
    UNION ALL
    SELECT source, payload ->> 'device_id'
    FROM sources
    WHERE json_type(payload, '$.device_id') = 'VARCHAR'
),
spellings AS (
    SELECT device_id,
           translate(device_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz')
               AS unit_key,
           count(*) FILTER (source = 'stored') AS stored_count,
           count(*) FILTER (source = 'message') AS message_count,
           count(*) FILTER (source = 'line') AS line_count
    FROM uses
    GROUP BY ALL
)
SELECT *,
       first(device_id) OVER (
           PARTITION BY unit_key ORDER BY stored_count + message_count + line_count DESC, device_id
       ) AS preferred_id
FROM spellings
WHERE unit_key <> ''
