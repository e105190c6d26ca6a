-- uses: topic_messages
SELECT topic_partition, topic_offset, ingest_ts, measurement_id, event_ts, sensor_id,
       doc ->> '$.sensor.sensor_type.name' AS type_name, doc ->> '$.sensor.sensor_type.manufacturer' AS manufacturer,
       location_id, doc ->> '$.location.latitude' AS latitude, doc ->> '$.location.longitude' AS longitude,
       doc ->> '$.location.country' AS country,
       CASE WHEN json_type(doc, '$.location.indoor') = 'BOOLEAN'
            THEN (doc ->> '$.location.indoor')::BOOLEAN END AS indoor,
       len(elements)::INTEGER AS value_count
FROM topic_messages
WHERE doc IS NOT NULL
