WITH
marked AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1
               AS skipped,
           row_number() OVER (PARTITION BY msg_value ORDER BY broker_time, partition_id, msg_offset)
               AS sending
    FROM telemetry_messages
)
SELECT partition_id,
       count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS hole_count,
       count(*) FILTER (sending > 1 AND octet_length(msg_value) > 0) AS repeat_count
FROM marked
GROUP BY ALL
