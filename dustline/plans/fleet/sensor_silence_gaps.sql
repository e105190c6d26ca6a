-- uses: stored_measurements
WITH gaps AS (
    SELECT sensor_id, event_ts AS silent_from,
           lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS resumed_at
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS gap_seconds
FROM gaps
WHERE resumed_at > silent_from + INTERVAL 15 MINUTE
