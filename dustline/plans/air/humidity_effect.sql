-- uses: readings_with_weather
WITH banded AS (
    SELECT sensor_id, least(floor(humidity / 10) * 10, 90)::INTEGER AS humidity_from,
           unnest(['P1', 'P2']) AS pollution_type, unnest([p1, p2]) AS reading
    FROM readings_with_weather
    WHERE sensor_id IS NOT NULL AND humidity BETWEEN 0 AND 100
),
compared AS (
    SELECT *, avg(reading) OVER (PARTITION BY sensor_id, pollution_type) AS usual FROM banded WHERE reading IS NOT NULL
)
SELECT pollution_type, humidity_from, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       avg(reading) AS mean_reading, avg(reading) / nullif(avg(usual), 0) AS relative_reading
FROM compared
GROUP BY ALL
