WITH
-- include series
,
reports AS (
    SELECT device_id, event_time,
           least(epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time), 300e6) AS held,
           lag(event_time) OVER in_order >= event_time - INTERVAL 5 MINUTES AS follows,
           lag(alerts) OVER in_order AS alerts_before,
           unnest(list_distinct(alerts)) AS alert_name
    FROM series
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
assigned AS (
    SELECT *,
           max(if(follows AND list_contains(alerts_before, alert_name), NULL, event_time)) OVER (
               PARTITION BY device_id, alert_name ORDER BY event_time
           ) AS raised_at
    FROM reports
),
activations AS (
    SELECT device_id, alert_name, count(*) AS reading_count, sum(held) AS held
    FROM assigned
    GROUP BY device_id, alert_name, raised_at
)
SELECT device_id,
       alert_name,
       count(*) AS activation_count,
       count(*) FILTER (reading_count = 1) AS fleeting_count,
       sum(held) / 1e6 AS active_seconds,
       max(held) / 1e6 AS longest_seconds
FROM activations
GROUP BY ALL
