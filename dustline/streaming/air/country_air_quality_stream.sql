-- uses: dust_readings, sites
WITH means AS (
    SELECT sensor_id, pollution_type, date_trunc('hour', event_ts) AS hour_start, avg(reading) AS mean
    FROM dust_readings
    GROUP BY ALL
)
SELECT coalesce(country, 'unknown') AS country, pollution_type, hour_start, count(*) AS sensors,
       avg(mean) AS mean_level, max(mean) AS max_level, count(*) FILTER (mean > 100) AS sensors_above
FROM means LEFT JOIN sites USING (sensor_id)
WHERE indoor IS NOT TRUE
GROUP BY ALL
