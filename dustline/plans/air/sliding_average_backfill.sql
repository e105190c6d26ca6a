-- uses: windowed_readings, newest_windows
WITH recomputed AS (
    SELECT sensor_id, pollution_type, window_start, window_end, count(*) AS readings, avg(reading) AS pollution_level
    FROM (SELECT DISTINCT * FROM windowed_readings)
    GROUP BY ALL
)
SELECT recomputed.*, if(known.window_end IS NULL, 'insert', 'update') AS merge_action,
       known.pollution_level AS previous_level
FROM recomputed LEFT JOIN newest_windows AS known USING (sensor_id, pollution_type, window_start)
