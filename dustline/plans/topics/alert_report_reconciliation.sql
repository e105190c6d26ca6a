-- uses: published_results
WITH counted AS (
    SELECT sensor_id, pollution_type, window_start,
           count(*) FILTER (topic = 'report') AS high_reports, count(*) FILTER (topic = 'alert') AS alerts,
           max(pollution_level) AS max_level, min(publish_ts) AS first_publish_ts
    FROM published_results
    WHERE (topic = 'alert' AND pollution_level IS NOT NULL) OR (topic = 'report' AND pollution_level > 100)
    GROUP BY ALL
)
SELECT sensor_id, pollution_type, window_start, if(alerts = 0, 'missing_alert', 'missing_report') AS finding,
       high_reports, alerts, max_level, first_publish_ts
FROM counted
WHERE high_reports = 0 OR alerts = 0
