WITH RECURSIVE
-- include measure_values
,
kept AS (
    SELECT device_id, measure_name, value, 0 AS pass_no
    FROM measure_values
    WHERE device_id IS NOT NULL AND value IS NOT NULL
      AND measure_name IN ('voltage', 'current_amps', 'temperature')
    UNION ALL
    SELECT device_id, measure_name, value, pass_no + 1
    FROM kept
    WHERE pass_no < 10
    WINDOW sensor AS (PARTITION BY device_id, measure_name)
    QUALIFY abs(value - avg(value) OVER sensor) <= 3 * stddev_pop(value) OVER sensor + 1e-6
),
passes AS (
    SELECT device_id, measure_name, pass_no, count(*) AS size,
           min(value) AS low, avg(value) AS mean, max(value) AS high
    FROM kept
    GROUP BY ALL
)
SELECT device_id,
       measure_name,
       max(size) AS value_count,
       min(size) AS kept_count,
       (count(DISTINCT size) - 1)::INTEGER AS rounds,
       arg_max(low, pass_no) AS band_low,
       arg_max(mean, pass_no) AS band_mean,
       arg_max(high, pass_no) AS band_high
FROM passes
GROUP BY ALL
