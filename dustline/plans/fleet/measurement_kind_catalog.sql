-- uses: stored_elements
SELECT coalesce(sensor.sensor_type.name, 'unknown') AS type_name, value_type, count(*) AS value_count,
       count(DISTINCT sensor_id) AS sensors, count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (value IS NOT NULL AND reading IS NULL) AS bad_values,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS avg_value, min(ingest_ts) AS first_seen
FROM stored_elements
WHERE value_type IS NOT NULL
GROUP BY ALL
