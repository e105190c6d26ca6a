-- uses: progress_documents
WITH marked AS (
    SELECT *, processed_rps < 0.95::DOUBLE * input_rps AS behind
    FROM progress_documents
    WHERE input_rps IS NOT NULL AND processed_rps IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT behind) OVER (PARTITION BY app_id, run_id ORDER BY logged_ts, metric_id) AS stretch
    FROM marked
)
SELECT app_id, run_id, first(metric_id ORDER BY logged_ts, metric_id) AS first_metric_id,
       min(logged_ts) AS start_ts, max(logged_ts) AS end_ts, count(*) AS batches,
       avg(input_rps - processed_rps) AS avg_deficit_rps
FROM numbered
WHERE behind
GROUP BY app_id, run_id, stretch
HAVING count(*) >= 3
