WITH busiest AS (
    SELECT topic_partition, decode(message_key) AS top_key, count(*) AS records
    FROM measurement_topic
    WHERE message_key IS NOT NULL
    GROUP BY topic_partition, message_key
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY records DESC, message_key) = 1
),
loads AS (
    SELECT topic_partition, count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
           count(DISTINCT message_key) AS distinct_keys
    FROM measurement_topic
    GROUP BY topic_partition
)
SELECT loads.*, top_key, coalesce(records, 0) AS top_key_messages, messages / avg(messages) OVER () AS load_ratio
FROM loads LEFT JOIN busiest USING (topic_partition)
