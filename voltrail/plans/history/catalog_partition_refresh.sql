WITH
-- include history
,
stages AS (
    SELECT 'registered' AS stage, event_time FROM history WHERE received_at < '2025-01-01'
    UNION ALL
    SELECT 'refreshed', event_time FROM history
)
SELECT stage,
       strftime(event_time, '%Y') AS year,
       strftime(event_time, '%m') AS month,
       strftime(event_time, '%d') AS day,
       count(*) AS row_count
FROM stages
GROUP BY ALL
