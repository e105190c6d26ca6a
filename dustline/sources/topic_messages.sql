-- Every record of the input topic, with its JSON object and the fields that most jobs need.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM measurement_topic),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc FROM texts
)
SELECT topic_partition, topic_offset, message_key, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, doc,
       doc ->> '$.id' AS measurement_id,
       doc ->> '$.sensor.id' AS sensor_id,
       try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') AS event_ts,
       CASE WHEN json_type(doc, '$.location.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.location.id' AS INTEGER) END AS location_id,
       CASE WHEN doc IS NOT NULL THEN coalesce(doc ->> '$.schema_version', '1') END AS schema_version,
       CASE WHEN json_type(doc, '$.sensordatavalues') = 'ARRAY'
            THEN json_extract(doc, '$.sensordatavalues[*]') END AS elements
FROM objects
