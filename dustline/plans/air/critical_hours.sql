-- The hours of the result topic with at least one alert per ten reports.
-- uses: published_results
SELECT date_trunc('hour', window_start) AS hour_start,
       count(*) FILTER (topic = 'alert') AS alerts, count(*) FILTER (topic = 'report') AS reports
FROM (SELECT DISTINCT topic, sensor_id, pollution_type, window_start FROM published_results)
GROUP BY hour_start
HAVING alerts > 0 AND 10 * alerts >= reports
