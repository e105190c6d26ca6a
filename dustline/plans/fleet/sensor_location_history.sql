-- uses: stored_measurements
WITH observed AS (
    SELECT sensor_id, event_ts, arg_max(location_id, record_id) AS location_id
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND location_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts)
              - row_number() OVER (PARTITION BY sensor_id, location_id ORDER BY event_ts) AS stay
    FROM observed
)
SELECT sensor_id, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY sensor_id ORDER BY min(event_ts)) AS valid_to,
       location_id, count(*) AS observations
FROM numbered
GROUP BY sensor_id, location_id, stay
