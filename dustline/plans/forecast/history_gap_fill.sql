-- uses: newest_windows, levels
WITH spans AS (
    SELECT *, lead(window_start) OVER (PARTITION BY sensor_id, pollution_type ORDER BY window_start) AS next_start
    FROM newest_windows
),
steps AS (
    SELECT sensor_id, pollution_type, window_start FROM spans
    UNION
    SELECT sensor_id, pollution_type, unnest(range(window_start, next_start, INTERVAL 5 MINUTE))
    FROM spans
    WHERE next_start <= window_start + INTERVAL 1 HOUR
),
recent AS (
    SELECT s.*, max(l.window_start) AS seen_start, arg_max(l.pollution_level, l.window_start) AS seen_level
    FROM steps AS s
    LEFT JOIN levels AS l
      ON l.sensor_id = s.sensor_id AND l.pollution_type = s.pollution_type
     AND l.window_start BETWEEN s.window_start - INTERVAL 1 HOUR AND s.window_start
    GROUP BY ALL
),
means AS (SELECT sensor_id, pollution_type, avg(pollution_level) AS mean_level FROM levels GROUP BY ALL)
SELECT sensor_id, pollution_type, window_start, coalesce(seen_level, mean_level) AS pollution_level,
       CASE WHEN seen_start = window_start THEN 'observed' WHEN seen_start IS NULL THEN 'mean' ELSE 'carried' END
           AS fill_source
FROM recent JOIN means USING (sensor_id, pollution_type)
