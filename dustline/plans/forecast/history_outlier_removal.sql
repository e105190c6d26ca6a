-- uses: levels
WITH quartiles AS (
    SELECT sensor_id, pollution_type,
           quantile_cont(pollution_level, 0.25) AS q1, quantile_cont(pollution_level, 0.75) AS q3
    FROM levels
    GROUP BY ALL
)
SELECT sensor_id, pollution_type, window_start, pollution_level,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM levels JOIN quartiles USING (sensor_id, pollution_type)
WHERE pollution_level BETWEEN lower_bound AND upper_bound
