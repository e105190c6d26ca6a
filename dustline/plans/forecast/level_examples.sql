-- Every level whose series has a level one hour later.
-- uses: levels
SELECT l.sensor_id, l.pollution_type, l.window_start, l.pollution_level, later.pollution_level AS target_level
FROM levels AS l JOIN levels AS later USING (sensor_id, pollution_type)
WHERE later.window_start = l.window_start + INTERVAL 1 HOUR
