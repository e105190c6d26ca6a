-- uses: stored_elements
WITH sensor_days AS (
    SELECT coalesce(location.country, 'unknown') AS country, value_type, sensor_id,
           event_ts::DATE - DATE '1970-01-01' AS day_no, avg(reading) AS mean
    FROM stored_elements
    WHERE value_type IN ('temperature', 'humidity', 'pressure') AND reading IS NOT NULL
      AND sensor_id IS NOT NULL AND event_ts IS NOT NULL AND location.indoor IS NOT TRUE
    GROUP BY ALL
),
country_days AS (SELECT country, value_type, day_no, avg(mean) AS mean FROM sensor_days GROUP BY ALL),
senders AS (SELECT country, value_type, count(DISTINCT sensor_id) AS sensors FROM sensor_days GROUP BY ALL)
SELECT country, value_type, count(*) AS day_count, sensors, avg(mean) AS mean_value,
       regr_slope(mean, day_no) AS slope_per_day
FROM country_days JOIN senders USING (country, value_type)
GROUP BY ALL
HAVING count(*) >= 3
