-- The stored dust readings that have a number, a sensor and a time.
-- uses: stored_elements
SELECT *, value_type AS pollution_type
FROM stored_elements
WHERE value_type IN ('P1', 'P2') AND reading IS NOT NULL AND sensor_id IS NOT NULL AND event_ts IS NOT NULL
