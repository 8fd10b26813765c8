WITH
-- include series
,
holds AS (
    SELECT device_id, status, event_time,
           least(
               lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time),
               event_time + INTERVAL 5 MINUTES
           ) AS held_until,
           event_time::DATE + INTERVAL 1 DAY AS midnight
    FROM series
),
pieces AS (
    SELECT device_id, status, event_time::DATE AS event_day,
           epoch_us(least(held_until, midnight)) - epoch_us(event_time) AS held
    FROM holds
    UNION ALL
    SELECT device_id, status, midnight::DATE, epoch_us(held_until) - epoch_us(midnight)
    FROM holds
    WHERE held_until > midnight
)
SELECT device_id,
       event_day,
       sum(if(status = 'operational', held, 0)) / 1e6 AS operational_seconds,
       sum(if(status = 'maintenance', held, 0)) / 1e6 AS maintenance_seconds,
       sum(if(status = 'fault', held, 0)) / 1e6 AS fault_seconds,
       sum(if(status IN ('operational', 'maintenance', 'fault'), 0, held)) / 1e6 AS other_seconds,
       sum(if(status = 'operational', held, 0)) / sum(held) AS availability
FROM pieces
GROUP BY ALL
