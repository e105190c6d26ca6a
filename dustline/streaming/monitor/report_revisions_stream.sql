-- uses: windowed_readings
WITH additions AS (
    SELECT ingest_ts::DATE AS batch_date, sensor_id, pollution_type, window_start, window_end,
           count(*) AS added, sum(reading) AS total
    FROM windowed_readings
    GROUP BY ALL
)
SELECT * EXCLUDE (added, total), (sum(added) OVER so_far)::BIGINT AS readings,
       sum(total) OVER so_far / readings AS pollution_level
FROM additions
WINDOW so_far AS (PARTITION BY sensor_id, pollution_type, window_start ORDER BY batch_date)
