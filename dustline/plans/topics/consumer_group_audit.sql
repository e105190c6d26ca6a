WITH counted AS (
    SELECT topic_partition, topic_offset, ingest_ts::TIMESTAMP AS ingest_ts,
           count(DISTINCT consumer_id) AS consumers, count(DISTINCT batch_no) AS batches
    FROM measurement_topic LEFT JOIN consumer_log USING (topic_partition, topic_offset)
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN consumers > 1 THEN 'shared'
                   WHEN batches > 1 THEN 'repeated'
                   WHEN batches = 1 THEN 'once'
                   WHEN max(batches) OVER (PARTITION BY topic_partition ORDER BY topic_offset DESC) > 0 THEN 'lost'
                   ELSE 'pending' END AS status
    FROM counted
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset)
              - row_number() OVER (PARTITION BY topic_partition, status ORDER BY topic_offset) AS stretch
    FROM judged
)
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, status,
       count(*) AS records, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM numbered
GROUP BY topic_partition, status, stretch
