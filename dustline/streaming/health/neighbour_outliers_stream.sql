-- uses: dust_readings
WITH placed AS (
    SELECT *,
           CASE WHEN regexp_full_match(location.latitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(location.latitude AS DOUBLE))
                THEN try_cast(location.latitude AS DOUBLE) END AS north,
           CASE WHEN regexp_full_match(location.longitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(location.longitude AS DOUBLE))
                THEN try_cast(location.longitude AS DOUBLE) END AS east
    FROM dust_readings
),
means AS (
    SELECT sensor_id, pollution_type, date_trunc('hour', event_ts) AS hour_start,
           floor(10 * north)::INTEGER AS cell_lat, floor(10 * east)::INTEGER AS cell_lon, avg(reading) AS sensor_mean
    FROM placed
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0)
    GROUP BY ALL
)
SELECT *, count(*) OVER tile AS sensors, median(sensor_mean) OVER tile AS cell_median
FROM means
WINDOW tile AS (PARTITION BY cell_lat, cell_lon, pollution_type, hour_start)
QUALIFY sensors >= 4 AND abs(sensor_mean - cell_median) > greatest(10, cell_median / 2)
