-- uses: level_examples, levels
WITH cut AS (
    SELECT min(window_start) AS moment
    FROM (SELECT window_start, count(*) OVER (ORDER BY window_start) AS so_far FROM level_examples)
    WHERE 5 * so_far >= 4 * (SELECT count(*) FROM level_examples)
),
lags AS (
    SELECT sensor_id, pollution_type, window_start + to_minutes(age) AS window_start,
           max(pollution_level) FILTER (age = 15) AS lag_15, max(pollution_level) FILTER (age = 30) AS lag_30,
           max(pollution_level) FILTER (age = 60) AS lag_60
    FROM (SELECT *, unnest([15, 30, 60]) AS age FROM levels)
    GROUP BY ALL
)
SELECT sensor_id, pollution_type, window_start, pollution_level, lag_15, lag_30, lag_60,
       hour(window_start)::INTEGER AS hour_of_day, target_level,
       CASE WHEN window_start > (SELECT moment FROM cut) THEN 'test'
            WHEN window_start + INTERVAL 1 HOUR <= (SELECT moment FROM cut) THEN 'train'
            ELSE 'gap' END AS data_set
FROM level_examples LEFT JOIN lags USING (sensor_id, pollution_type, window_start)
