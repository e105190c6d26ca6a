-- uses: unknown_fields
SELECT field_path, ingest_ts AS first_seen, topic_partition, topic_offset, decode(message_key) AS sender
FROM unknown_fields
QUALIFY row_number() OVER (PARTITION BY field_path ORDER BY ingest_ts, topic_partition, topic_offset) = 1
