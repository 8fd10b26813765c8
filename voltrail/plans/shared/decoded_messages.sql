-- include message_texts
,
-- include decoded
