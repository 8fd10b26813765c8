WITH
-- include message_texts
SELECT partition_id, msg_offset, key, text AS value
FROM texts
