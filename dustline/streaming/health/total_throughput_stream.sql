-- uses: progress_documents
WITH run_minutes AS (
    SELECT app_id, run_id, date_trunc('minute', logged_ts) AS minute_start,
           avg(input_rps) AS ips, avg(processed_rps) AS ops
    FROM progress_documents
    WHERE input_rps IS NOT NULL AND processed_rps IS NOT NULL
    GROUP BY ALL
)
SELECT app_id, minute_start, count(*) AS runs, sum(ips) AS total_ips, sum(ops) AS total_ops
FROM run_minutes
GROUP BY ALL
