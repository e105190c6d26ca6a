-- uses: unknown_fields
SELECT field_path, count(*) AS messages, count(DISTINCT message_key) AS senders,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM unknown_fields
GROUP BY field_path
