-- uses: stored_elements
WITH records AS (
    SELECT record_id, sensor_id, location_id, event_ts,
           avg(reading) FILTER (value_type = 'P1') AS p1,
           avg(reading) FILTER (value_type = 'P2') AS p2,
           avg(reading) FILTER (value_type = 'temperature') AS temperature,
           avg(reading) FILTER (value_type = 'humidity') AS humidity
    FROM (SELECT DISTINCT * FROM stored_elements WHERE event_ts IS NOT NULL)
    GROUP BY ALL
),
weather AS (SELECT * FROM records WHERE temperature IS NOT NULL OR humidity IS NOT NULL)
SELECT d.* EXCLUDE (temperature, humidity),
       arg_max(w.temperature, (w.event_ts, w.record_id)) AS temperature,
       arg_max(w.humidity, (w.event_ts, w.record_id)) AS humidity
FROM records AS d
LEFT JOIN weather AS w
  ON w.location_id = d.location_id AND w.event_ts BETWEEN d.event_ts - INTERVAL 30 MINUTE AND d.event_ts
WHERE d.p1 IS NOT NULL OR d.p2 IS NOT NULL
GROUP BY ALL
