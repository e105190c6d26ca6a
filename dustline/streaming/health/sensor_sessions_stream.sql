-- uses: stored_measurements
WITH marked AS (
    SELECT sensor_id, event_ts,
           event_ts > lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) + INTERVAL 15 MINUTE AS begins
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT sensor_id, min(event_ts) AS session_start, max(event_ts) AS last_event_ts,
       last_event_ts + INTERVAL 15 MINUTE AS silent_at, count(*) AS messages
FROM numbered
GROUP BY sensor_id, session_no
HAVING silent_at <= (SELECT max(event_ts) FROM marked) - INTERVAL 5 MINUTE
