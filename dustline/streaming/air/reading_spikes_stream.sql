-- uses: dust_readings
WITH points AS (SELECT sensor_id, pollution_type, event_ts, max(reading) AS reading FROM dust_readings GROUP BY ALL)
SELECT p.*, count(*) AS baseline_points, avg(earlier.reading) AS baseline_mean
FROM points AS p JOIN points AS earlier USING (sensor_id, pollution_type)
WHERE earlier.event_ts >= p.event_ts - INTERVAL 15 MINUTE AND earlier.event_ts < p.event_ts
GROUP BY p.sensor_id, p.pollution_type, p.event_ts, p.reading
HAVING baseline_points >= 3 AND p.reading > 3 * baseline_mean AND p.reading > baseline_mean + 20
