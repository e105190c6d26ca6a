-- uses: topic_messages
SELECT topic_partition, topic_offset, schema_version,
       CASE WHEN doc IS NULL THEN 'rejected' WHEN schema_version = '1' THEN 'processed' ELSE 'deferred' END AS route,
       CASE WHEN schema_version = '1'
            THEN coalesce(len([item FOR item IN elements IF (item ->> '$.value_type') IN ('P1', 'P2')]), 0)::INTEGER
       END AS pollution_values
FROM topic_messages
