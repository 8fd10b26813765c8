WITH
-- include series
,
gaps AS (
    SELECT device_id, event_time::DATE AS event_day,
           epoch_us(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time))
               - epoch_us(event_time) AS gap
    FROM series
),
steps AS (
    SELECT device_id, event_day, greatest((gap + 500000) // 1000000, 1) AS step
    FROM gaps
    WHERE gap <= 300e6
),
cadences AS (
    SELECT DISTINCT ON (device_id, event_day) device_id, event_day, step AS cadence_seconds
    FROM steps
    GROUP BY device_id, event_day, step
    ORDER BY count(*) DESC, step
)
SELECT device_id,
       event_day,
       cadence_seconds,
       count(*) AS step_count,
       sum(greatest(floor(step / cadence_seconds - 0.5), 0))::BIGINT AS missing_count,
       step_count / (step_count + missing_count) AS completeness
FROM steps JOIN cadences USING (device_id, event_day)
GROUP BY device_id, event_day, cadence_seconds
