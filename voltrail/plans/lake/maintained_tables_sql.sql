WITH
-- include history
,
-- include decoded_dumps
,
delivered AS (
    SELECT stage_no, reading_id, device_id, event_time, temperature, status
    FROM finite_history
    JOIN (VALUES (1), (2), (3), (4)) AS stages(stage_no)
      ON stage_no > (received_at >= '2024-12-31')::INT + (received_at >= '2025-01-03')::INT
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
),
stored AS (
    SELECT DISTINCT ON (stage_no, device_id, event_time) stage_no, device_id, temperature
    FROM (SELECT * FROM delivered UNION ALL BY NAME SELECT 4 AS stage_no, * FROM decoded)
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY exported_at DESC NULLS LAST, dump_id DESC, record_no DESC, reading_id DESC
),
others AS (
    SELECT stage_no, device_id,
           count(DISTINCT date_trunc('hour', event_time)) AS hour_count,
           count(*) AS row_count,
           max(event_time) AS latest_time,
           last(status ORDER BY event_time, reading_id) AS latest_status
    FROM delivered
    GROUP BY ALL
)
SELECT stage_no, device_id,
       count(*) AS history_count,
       avg(temperature) AS mean_temperature,
       coalesce(hour_count, 0) AS summary_hours,
       coalesce(row_count, 0) AS summary_count,
       latest_time, latest_status
FROM stored LEFT JOIN others USING (stage_no, device_id)
GROUP BY ALL
