-- uses: dust_readings
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM dust_readings
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(reading) FILTER (pollution_type = 'P1') AS p1_mean, avg(reading) FILTER (pollution_type = 'P2') AS p2_mean,
       coalesce(p1_mean > 100 OR p2_mean > 100, false) AS is_alert
FROM windowed
GROUP BY sensor_id, window_start
