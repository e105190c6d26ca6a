-- Each series' mean and maximum per hour.
-- uses: levels
SELECT sensor_id, pollution_type, date_trunc('hour', window_start) AS hour_start,
       avg(pollution_level) AS mean_level, max(pollution_level) AS peak
FROM levels
GROUP BY ALL
