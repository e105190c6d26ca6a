-- uses: levels
WITH marked AS (
    SELECT *, window_start > lag(window_start) OVER series + INTERVAL 15 MINUTE AS begins
    FROM levels
    WHERE pollution_level > 100
    WINDOW series AS (PARTITION BY sensor_id, pollution_type ORDER BY window_start)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id, pollution_type ORDER BY window_start) AS episode
    FROM marked
)
SELECT sensor_id, pollution_type, min(window_start) AS episode_start, max(window_end) AS episode_end,
       date_sub('minute', episode_start, episode_end) AS duration_minutes, count(*) AS windows,
       avg(pollution_level) AS mean_level, max(pollution_level) AS peak_level,
       first(window_start ORDER BY pollution_level DESC, window_start) AS peak_start
FROM numbered
GROUP BY sensor_id, pollution_type, episode
