-- uses: windowed_readings
WITH flagged AS (
    SELECT sensor_id, date_trunc('hour', window_end - INTERVAL 1 SECOND) AS hour_start, avg(reading) > 100 AS is_alert
    FROM windowed_readings
    GROUP BY sensor_id, pollution_type, window_end
)
SELECT hour_start, count(*) AS reports, count(*) FILTER (is_alert) AS alerts,
       count(DISTINCT sensor_id) FILTER (is_alert) AS alerting_sensors,
       alerts / reports AS alert_rate, 10 * alerts >= reports AS is_critical
FROM flagged
GROUP BY hour_start
