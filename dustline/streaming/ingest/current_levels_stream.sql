-- uses: published_results
SELECT sensor_id, pollution_type, window_start, window_end, pollution_level, publish_ts,
       pollution_level > 100 AS is_alert
FROM published_results
WHERE topic = 'report' AND pollution_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, pollution_type ORDER BY window_start DESC, topic_offset DESC) = 1
