WITH
-- include series
,
examples AS (
    SELECT device_id, temperature, current_amps AS amps,
           (epoch_us(event_time) - min(epoch_us(event_time)) OVER (PARTITION BY device_id)) / 864e8
               AS days
    FROM series
    WHERE status = 'operational'
      AND temperature BETWEEN 20 AND 45 AND current_amps BETWEEN 10 AND 20
      AND event_time BETWEEN received_at - INTERVAL 7 DAYS AND received_at + INTERVAL 7 DAYS
),
moments AS (
    SELECT device_id,
           var_pop(amps) AS aa, var_pop(days) AS dd, covar_pop(amps, days) AS ad,
           covar_pop(amps, temperature) AS ay, covar_pop(days, temperature) AS dy,
           if(min(amps) < max(amps) AND ad * ad <= 0.999 * aa * dd, aa * dd - ad * ad, NULL)
               AS determinant
    FROM examples
    GROUP BY device_id
)
SELECT device_id,
       count(*) AS example_count,
       avg(temperature) AS mean_temperature,
       per_amp AS degrees_per_amp,
       per_day AS degrees_per_day,
       stddev_pop(temperature - per_amp * amps - per_day * days) AS rmse
FROM examples
JOIN (
    SELECT device_id,
           (ay * dd - dy * ad) / determinant AS per_amp,
           (dy * aa - ay * ad) / determinant AS per_day
    FROM moments
) USING (device_id)
GROUP BY ALL
HAVING example_count >= 30
