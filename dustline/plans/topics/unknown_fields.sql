-- Each message once for every field of it that the schema does not declare.
-- uses: topic_messages, topic_elements
WITH objects AS (
    SELECT topic_partition, topic_offset, '' AS prefix, doc AS node,
           ['id', 'timestamp', 'location', 'sensor', 'sensordatavalues'] AS declared
    FROM topic_messages
    UNION ALL
    SELECT topic_partition, topic_offset, 'location.', doc -> '$.location',
           ['id', 'latitude', 'longitude', 'altitude', 'country', 'exact_location', 'indoor']
    FROM topic_messages
    UNION ALL
    SELECT topic_partition, topic_offset, 'sensor.', doc -> '$.sensor', ['id', 'pin', 'sensor_type']
    FROM topic_messages
    UNION ALL
    SELECT topic_partition, topic_offset, 'sensor.sensor_type.', doc -> '$.sensor.sensor_type',
           ['id', 'name', 'manufacturer']
    FROM topic_messages
    UNION ALL
    SELECT topic_partition, topic_offset, 'sensordatavalues[].', item, ['id', 'value', 'value_type']
    FROM topic_elements
)
SELECT DISTINCT topic_partition, topic_offset, message_key, ingest_ts, prefix || member AS field_path
FROM (SELECT *, unnest(json_keys(node)) AS member FROM objects)
JOIN topic_messages USING (topic_partition, topic_offset)
WHERE NOT list_contains(declared, member)
