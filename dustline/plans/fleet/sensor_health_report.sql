-- uses: stored_measurements, stored_elements
WITH records AS (
    SELECT DISTINCT record_id, sensor_id, measurement_id, event_ts, ingest_ts,
           event_ts IS NULL OR coalesce(len(sensordatavalues), 0) = 0
               OR record_id IN (SELECT record_id FROM stored_elements WHERE reading IS NULL) AS is_faulty
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL
),
everyone AS (SELECT sensor_id FROM sensors UNION SELECT sensor_id FROM records)
SELECT sensor_id, sensor_id IN (SELECT sensor_id FROM sensors) AS registered, count(record_id) AS messages,
       count(measurement_id) - count(DISTINCT measurement_id) AS resent,
       count(*) FILTER (ingest_ts > event_ts + INTERVAL 5 MINUTE) AS delayed,
       count(*) FILTER (is_faulty) AS faulty, max(ingest_ts) AS last_heard,
       CASE WHEN last_heard IS NULL THEN 'never_heard'
            WHEN last_heard + INTERVAL 15 MINUTE < (SELECT max(ingest_ts) FROM stored_measurements) THEN 'silent'
            ELSE 'active' END AS status
FROM everyone LEFT JOIN records USING (sensor_id)
GROUP BY sensor_id
