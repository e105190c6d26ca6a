-- uses: topic_elements
WITH reports AS (
    SELECT sensor_id, value_type AS pollution_type, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
           avg(reading) AS pollution_level
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
        FROM topic_elements
    )
    WHERE value_type IN ('P1', 'P2') AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT 'report' AS topic, * FROM reports
UNION ALL
SELECT 'alert', * FROM reports WHERE pollution_level > 100
