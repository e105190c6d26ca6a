-- uses: topic_elements, sensor_clock_offsets
WITH corrected AS (
    SELECT sensor_id, value_type AS pollution_type, reading, ingest_ts, coalesce(clock.offset_hours, 0) AS hours,
           event_ts - to_hours(hours) AS corrected_ts
    FROM topic_elements LEFT JOIN sensor_clock_offsets AS clock USING (sensor_id)
    WHERE value_type IN ('P1', 'P2') AND sensor_id IS NOT NULL AND reading IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, corrected_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM corrected
    WHERE corrected_ts <= ingest_ts
)
SELECT sensor_id, pollution_type, window_start, window_start + INTERVAL 15 MINUTE AS window_end, hours AS offset_hours,
       count(*) AS readings, avg(reading) AS pollution_level, pollution_level > 100 AS is_alert
FROM windowed
WHERE window_start + INTERVAL 15 MINUTE > ingest_ts - INTERVAL 5 MINUTE
GROUP BY sensor_id, pollution_type, window_start, hours
