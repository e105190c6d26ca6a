-- uses: stored_elements
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, coalesce(event_ts, ingest_ts))
              - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM stored_elements
    WHERE value_type IN ('P1', 'P2') AND reading IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT sensor_id, value_type AS pollution_type, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS readings, count(*) FILTER (event_ts IS NULL) AS fallback_readings, avg(reading) AS pollution_level
FROM windowed
GROUP BY ALL
