WITH
-- include message_texts
SELECT key, text AS value
FROM texts JOIN telemetry_messages USING (partition_id, msg_offset)
WHERE epoch_us(broker_time) >= epoch_us(TIMESTAMP '2025-01-05 12:00:00')
