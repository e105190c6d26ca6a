-- uses: topic_elements
SELECT topic_partition, topic_offset, element_no, sensor_id, event_ts, value_id, value_type, reading
FROM topic_elements
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
