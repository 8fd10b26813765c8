WITH
leads AS (
    SELECT device_id, (epoch_us(event_time) - epoch_us(received_at)) / 1e6 AS lead
    FROM readings
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT device_id,
       count(*) AS timed_count,
       count(*) FILTER (lead > 0) AS ahead_count,
       count(*) FILTER (abs(lead) > 7 * 86400) AS reset_count,
       median(lead) AS median_lead,
       median(lead) > 0 AS runs_fast
FROM leads
GROUP BY device_id
