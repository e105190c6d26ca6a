-- uses: level_examples
WITH fits AS (
    SELECT sensor_id, pollution_type, count(*) AS examples,
           regr_intercept(target_level, pollution_level) AS intercept,
           regr_slope(target_level, pollution_level) AS slope
    FROM level_examples
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(pollution_level) < max(pollution_level)
)
SELECT fits.*, sqrt(avg(pow(target_level - intercept - slope * pollution_level, 2))) AS rmse,
       sqrt(avg(pow(target_level - pollution_level, 2))) AS baseline_rmse
FROM fits JOIN level_examples USING (sensor_id, pollution_type)
GROUP BY ALL
