-- uses: topic_elements, message_quality_classes
WITH accepted AS (
    SELECT DISTINCT measurement_id, sensor_id, event_ts, value_id, value_type, reading
    FROM topic_elements JOIN message_quality_classes USING (topic_partition, topic_offset)
    WHERE quality_class = 'valid' AND value_type IN ('P1', 'P2')
)
SELECT sensor_id, value_type AS pollution_type, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS readings, avg(reading) AS pollution_level, avg(reading) > 100 AS is_alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM accepted
)
WHERE window_end <= (SELECT max(event_ts) FROM accepted) - INTERVAL 5 MINUTE
GROUP BY ALL
