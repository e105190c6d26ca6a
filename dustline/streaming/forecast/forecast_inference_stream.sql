-- uses: published_results
SELECT topic_offset, sensor_id, pollution_type, window_start, pollution_level,
       0.8 * pollution_level + 5 AS forecast_level
FROM published_results
WHERE topic = 'report' AND pollution_level IS NOT NULL
