-- uses: progress_documents
SELECT app_id, run_id, count(*) AS batches, min(logged_ts) AS first_ts, max(logged_ts) AS last_ts,
       sum(num_input_rows)::BIGINT AS input_rows,
       avg(input_rps) AS avg_ips, avg(processed_rps) AS avg_ops, avg(batch_duration) AS avg_batch_duration,
       1000 * sum(num_input_rows) FILTER (batch_duration > 0)
           / sum(batch_duration) FILTER (batch_duration > 0 AND num_input_rows IS NOT NULL) AS weighted_ops,
       count(*) OVER (PARTITION BY app_id) AS app_runs
FROM progress_documents
GROUP BY app_id, run_id
