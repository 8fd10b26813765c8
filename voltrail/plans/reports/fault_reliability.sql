WITH
-- include series
,
steps AS (
    SELECT device_id, status,
           status = 'fault' AND lag(status) OVER in_order IS DISTINCT FROM 'fault' AS starts_outage,
           epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) AS gap,
           epoch_us(min(event_time) FILTER (status = 'operational') OVER (
               in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           )) - epoch_us(event_time) AS recovery
    FROM series
    WHERE status IN ('operational', 'fault')
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id,
       count(*) FILTER (starts_outage) AS outage_count,
       count(recovery) FILTER (starts_outage) AS recovered_count,
       avg(recovery) FILTER (starts_outage) / 1e6 AS mean_recovery_seconds,
       max(recovery) FILTER (starts_outage) / 1e6 AS max_recovery_seconds,
       sum(if(status = 'operational' AND gap <= 300e6, gap, 0)) / 1e6 AS operating_seconds,
       operating_seconds / nullif(outage_count, 0) AS seconds_between_outages
FROM steps
GROUP BY device_id
