-- uses: benchmark_results
SELECT file_name, line_no,
       CASE WHEN trim(line_text) = '' THEN 'blank'
            WHEN trim(string_split(line_text, ',')[1]) = 'n_sensors' THEN 'header'
            WHEN len(string_split(line_text, ',')) = 7 THEN 'failed'
            WHEN n_sensors IS NOT NULL THEN 'result'
            ELSE 'invalid' END AS status,
       n_sensors, msg_p_s, p_extra, p_missing, p_wrong, avg_ips, avg_ops, avg_batch_duration, run_id
FROM benchmark_lines LEFT JOIN benchmark_results USING (file_name, line_no)
