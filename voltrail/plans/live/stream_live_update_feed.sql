WITH
-- include history
,
usable AS (
    SELECT *, coalesce(list_sort(list_distinct(alerts)), []) AS names
    FROM history
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
),
-- include fresh_arrivals
,
changes AS (
    SELECT *, coalesce(lag(names) OVER in_order, []) AS names_before
    FROM fresh
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
    QUALIFY names IS DISTINCT FROM lag(names) OVER in_order
         OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT device_id,
       row_number() OVER (PARTITION BY device_id ORDER BY event_time) AS update_no,
       event_time,
       status,
       list_filter(names, lambda name: NOT list_contains(names_before, name)) AS raised,
       list_filter(names_before, lambda name: NOT list_contains(names, name)) AS cleared
FROM changes
