-- uses: benchmark_results
SELECT file_name, msg_p_s, (row_number() OVER (PARTITION BY file_name ORDER BY msg_p_s))::INTEGER AS point_no,
       count(*) AS results, avg(avg_ips) AS avg_ips, avg(avg_ops) AS avg_ops,
       avg(avg_batch_duration) AS avg_batch_duration, avg(r.avg_ops) >= 0.95::DOUBLE * avg(r.avg_ips) AS keeps_up
FROM benchmark_results AS r
WHERE suite = 'speed'
GROUP BY file_name, msg_p_s
