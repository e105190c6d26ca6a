-- uses: critical_hours, published_results, levels
WITH alerting AS (
    SELECT hour_start, sensor_id, pollution_type, count(DISTINCT window_start) AS alert_windows
    FROM published_results JOIN critical_hours ON hour_start = date_trunc('hour', window_start)
    WHERE topic = 'alert'
    GROUP BY ALL
)
SELECT a.*, count(pollution_level) AS history_windows, avg(pollution_level) AS history_mean,
       max(pollution_level) AS history_max
FROM alerting AS a
LEFT JOIN levels AS l ON l.sensor_id = a.sensor_id AND l.pollution_type = a.pollution_type AND window_end <= hour_start
GROUP BY ALL
