-- DuckDB turns a bad byte into '?', so real question marks are parked on U+E000 meanwhile.
texts AS (
    SELECT partition_id, msg_offset,
           translate(
               decode(replace(msg_key::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
               '?' || chr(57344), chr(65533) || '?'
           ) AS key,
           translate(
               decode(replace(msg_value::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
               '?' || chr(57344), chr(65533) || '?'
           ) AS text
    FROM telemetry_messages
)
