-- uses: levels
SELECT sensor_id, pollution_type, window_start, pollution_level, count(*) OVER last_hour AS windows,
       avg(pollution_level) OVER last_hour AS rolling_mean, max(pollution_level) OVER last_hour AS rolling_max
FROM levels
WINDOW last_hour AS (PARTITION BY sensor_id, pollution_type ORDER BY epoch_us(window_start) RANGE 3599999999 PRECEDING)
