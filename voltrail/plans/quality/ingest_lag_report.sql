WITH
-- include history
,
lags AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag
    FROM history
)
SELECT hour_start,
       count(*) AS row_count,
       count(lag) AS timed_count,
       count(*) FILTER (lag < 0) AS early_count,
       count(*) FILTER (lag > 600) AS late_count,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY ALL
