-- uses: newest_windows
WITH oldest AS (
    SELECT sensor_id, pollution_type, make_timestamp(epoch_us(window_start)) AS window_start,
           CASE WHEN isfinite(pollution_level) THEN pollution_level END AS first_level
    FROM report_history AS h
    QUALIFY row_number() OVER (PARTITION BY sensor_id, pollution_type, h.window_start ORDER BY record_id) = 1
)
SELECT pollution_type, window_start::DATE AS level_date, count(*) AS windows,
       count(*) FILTER (first_level IS DISTINCT FROM pollution_level) AS revised_windows,
       count(*) FILTER (first_level > 100 AND coalesce(pollution_level, 0) <= 100) AS retracted_alerts,
       count(*) FILTER (pollution_level > 100 AND coalesce(first_level, 0) <= 100) AS belated_alerts,
       avg(epoch(publish_ts - window_end)) AS avg_settled_s, max(epoch(publish_ts - window_end)) AS max_settled_s
FROM newest_windows JOIN oldest USING (sensor_id, pollution_type, window_start)
GROUP BY ALL
