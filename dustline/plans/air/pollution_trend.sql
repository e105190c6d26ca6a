-- uses: daily_levels_incremental
WITH numbered AS (
    SELECT *, level_date - min(level_date) OVER (PARTITION BY sensor_id, pollution_type) AS day_no
    FROM daily_levels_incremental
)
SELECT sensor_id, pollution_type, count(*) AS day_count, min(level_date) AS first_date, max(level_date) AS last_date,
       avg(mean_level) AS mean_level, regr_slope(d.mean_level, day_no) AS slope_per_day,
       regr_intercept(d.mean_level, day_no) AS start_level
FROM numbered AS d
GROUP BY sensor_id, pollution_type
HAVING count(*) >= 3
