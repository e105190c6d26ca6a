-- Of the deliveries in one batch, the earliest is kept.
-- uses: stored_measurements
SELECT measurement_id, sensor_id, event_ts, record_id, ingest_ts
FROM stored_measurements
WHERE measurement_id IS NOT NULL AND sensor_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY measurement_id, sensor_id, event_ts ORDER BY ingest_ts, record_id) = 1
