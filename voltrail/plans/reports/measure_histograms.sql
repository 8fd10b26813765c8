WITH
-- include measure_values
,
widths (measure_name, width) AS (
    VALUES ('voltage', 2), ('current_amps', 0.5), ('temperature', 1), ('state_of_charge', 5),
           ('power_output', 50)
),
bins AS (
    SELECT status, measure_name, floor(value / width) * width + 0 AS bin_start,
           count(*) AS value_count
    FROM measure_values JOIN widths USING (measure_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT *, value_count / sum(value_count) OVER (PARTITION BY status, measure_name) AS value_share
FROM bins
