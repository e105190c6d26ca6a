-- uses: levels
SELECT sensor_id, pollution_type, window_start, pollution_level, lag(window_start) OVER series AS previous_start,
       lag(pollution_level) OVER series AS previous_level, pollution_level - previous_level AS rise
FROM levels
WINDOW series AS (PARTITION BY sensor_id, pollution_type ORDER BY window_start)
QUALIFY window_start <= previous_start + INTERVAL 15 MINUTE AND pollution_level >= 2 * previous_level AND rise >= 20
