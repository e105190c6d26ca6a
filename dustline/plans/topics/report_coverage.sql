-- uses: topic_elements, published_results
WITH expected AS (
    SELECT DISTINCT sensor_id, value_type AS pollution_type, true AS is_expected,
           time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM topic_elements
    WHERE value_type IN ('P1', 'P2') AND sensor_id IS NOT NULL AND event_ts IS NOT NULL
),
reported AS (
    SELECT DISTINCT sensor_id, pollution_type, window_start, true AS is_reported
    FROM published_results
    WHERE topic = 'report'
)
SELECT pollution_type, date_trunc('hour', window_start) AS hour_start, count(is_expected) AS expected_windows,
       count(*) - count(is_reported) AS missing_windows, count(*) - count(is_expected) AS unexpected_windows,
       1 - missing_windows / nullif(expected_windows, 0) AS coverage
FROM expected FULL JOIN reported USING (sensor_id, pollution_type, window_start)
GROUP BY pollution_type, hour_start
