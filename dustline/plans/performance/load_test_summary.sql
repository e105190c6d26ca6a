-- uses: test_documents
SELECT test_id, run_id, n_sensors, msg_p_s, p_extra, p_missing, p_wrong, count(*) AS batches,
       avg(input_rps) AS avg_ips, avg(processed_rps) AS avg_ops, avg(batch_duration) AS avg_batch_duration
FROM test_documents
GROUP BY ALL
