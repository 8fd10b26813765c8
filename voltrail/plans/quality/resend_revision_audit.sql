WITH
-- include measure_values
,
resent AS (
    SELECT event_time, measure_name,
           first(value ORDER BY reading_id) AS original,
           last(value ORDER BY reading_id) AS revised
    FROM measure_values
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY device_id, event_time, measure_name
    HAVING count(DISTINCT reading_id) > 1
)
SELECT event_time::DATE AS event_day,
       measure_name,
       count(*) AS resent_count,
       count(*) FILTER (original IS DISTINCT FROM revised) AS revised_count,
       max(abs(revised - original)) AS max_revision
FROM resent
GROUP BY ALL
