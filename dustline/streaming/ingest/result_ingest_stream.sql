-- uses: published_results, newest_windows
WITH newest AS (
    SELECT sensor_id, pollution_type, window_start, window_end, pollution_level, publish_ts
    FROM published_results
    WHERE topic = 'report'
    QUALIFY row_number() OVER (PARTITION BY sensor_id, pollution_type, window_start ORDER BY topic_offset DESC) = 1
)
SELECT *, 'topic' AS origin FROM newest
UNION ALL
SELECT *, 'history' FROM newest_windows ANTI JOIN newest USING (sensor_id, pollution_type, window_start)
