-- uses: benchmark_results
WITH kinds AS (
    SELECT *, 'extra' AS fault_kind, p_extra AS fault_rate FROM benchmark_results WHERE p_missing = 0 AND p_wrong = 0
    UNION ALL SELECT *, 'missing', p_missing FROM benchmark_results WHERE p_extra = 0 AND p_wrong = 0
    UNION ALL SELECT *, 'wrong', p_wrong FROM benchmark_results WHERE p_extra = 0 AND p_missing = 0
)
SELECT file_name, fault_kind,
       (row_number() OVER (PARTITION BY file_name, fault_kind ORDER BY fault_rate))::INTEGER AS point_no,
       fault_rate, count(*) AS results, avg(avg_ips) AS avg_ips, avg(avg_ops) AS avg_ops
FROM kinds
WHERE suite = 'faults'
GROUP BY file_name, fault_kind, fault_rate
