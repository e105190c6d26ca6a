-- uses: benchmark_results
WITH points AS (
    SELECT file_name, coalesce(run_id, '') AS run_id, n_sensors, avg(avg_ops) AS avg_ops
    FROM benchmark_results
    WHERE suite = 'parallelism'
    GROUP BY ALL
)
SELECT file_name, run_id, n_sensors, (row_number() OVER curve)::INTEGER AS point_no, avg_ops,
       avg_ops / nullif(first_value(avg_ops) OVER curve, 0) AS relative_ops,
       count(*) OVER same_load AS runs, sum(avg_ops) OVER same_load AS total_ops
FROM points
WINDOW curve AS (PARTITION BY file_name, run_id ORDER BY n_sensors), same_load AS (PARTITION BY file_name, n_sensors)
