-- uses: topic_messages
WITH ordered AS (
    SELECT date_trunc('hour', ingest_ts) AS hour_start, schema_version, message_key,
           row_number() OVER (
               PARTITION BY hour_start, message_key ORDER BY ingest_ts DESC, topic_partition DESC, topic_offset DESC
           ) = 1 AS is_last
    FROM topic_messages
    WHERE message_key IS NOT NULL AND doc IS NOT NULL
)
SELECT hour_start, schema_version, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS message_share,
       count(DISTINCT message_key) AS senders, count(*) FILTER (is_last) AS senders_at_close
FROM ordered
GROUP BY hour_start, schema_version
