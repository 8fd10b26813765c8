WITH
-- include message_texts
SELECT key, text AS value
FROM texts
