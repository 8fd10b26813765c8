-- The decoded messages of both topics. Question marks are parked as in "message_texts".
texts AS (
    SELECT source_name, partition_id, msg_offset,
           make_timestamp(epoch_us(broker_time)) AS received_at,
           translate(
               decode(replace(msg_value::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
               '?' || chr(57344), chr(65533) || '?'
           ) AS text
    FROM (
        SELECT 'telemetry_messages' AS source_name, * FROM telemetry_messages
        UNION ALL BY NAME
        SELECT 'commissioning_messages' AS source_name, * FROM commissioning_messages
    )
),
-- include decoded
