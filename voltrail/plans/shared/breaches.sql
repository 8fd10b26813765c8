-- The rows of "measure_values" with each rule that they breach.
breaches AS (
    SELECT *
    FROM measure_values JOIN alert_rules USING (measure_name)
    WHERE isfinite(threshold)
      AND (direction = 'above' AND value > threshold OR direction = 'below' AND value < threshold)
)
