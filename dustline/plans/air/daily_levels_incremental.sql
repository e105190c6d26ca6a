-- uses: levels
SELECT sensor_id, pollution_type, window_start::DATE AS level_date, count(*) AS windows,
       avg(pollution_level) AS mean_level, min(pollution_level) AS min_level, max(pollution_level) AS max_level,
       count(*) FILTER (pollution_level > 100) AS alert_windows
FROM levels
GROUP BY ALL
