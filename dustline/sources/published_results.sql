-- The published results that name a series and a window.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM result_topic),
objects AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM texts),
fields AS (
    SELECT topic, topic_offset, make_timestamp(epoch_us(publish_ts)) AS publish_ts,
           doc ->> '$.sensor_id' AS sensor_id,
           doc ->> '$.pollution_type' AS pollution_type,
           try_strptime(doc ->> '$.window.start', '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
           try_strptime(doc ->> '$.window.end', '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
           CASE WHEN json_type(doc, '$.pollution_level') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.pollution_level')::DOUBLE END AS pollution_level
    FROM objects
)
SELECT * FROM fields
WHERE sensor_id IS NOT NULL AND pollution_type IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
