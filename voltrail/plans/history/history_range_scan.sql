WITH
-- include history
SELECT *
FROM history
WHERE event_time >= '2024-12-31 15:30:00' AND event_time < '2025-01-02 06:15:00'
