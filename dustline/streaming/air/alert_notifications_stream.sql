-- uses: published_results, sites
WITH alerts AS (
    SELECT sensor_id, pollution_type, window_start, arg_min(pollution_level, topic_offset) AS pollution_level
    FROM published_results
    WHERE topic = 'alert' AND pollution_level IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, location_id, country, latitude, longitude
FROM alerts AS a LEFT JOIN sites USING (sensor_id)
WHERE NOT EXISTS (
    SELECT 1 FROM alerts AS earlier
    WHERE earlier.sensor_id = a.sensor_id AND earlier.pollution_type = a.pollution_type
      AND earlier.window_start >= a.window_start - INTERVAL 30 MINUTE AND earlier.window_start < a.window_start
)
