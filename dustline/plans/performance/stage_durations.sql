WITH timings AS (
    SELECT app_id, run_id, unnest(map_keys(duration_ms)) AS stage, unnest(map_values(duration_ms)) AS ms
    FROM query_metrics
    WHERE query_state IS NULL
),
stages AS (
    SELECT app_id, run_id, stage, count(*) AS batches, sum(ms)::BIGINT AS total_ms, avg(ms) AS avg_ms, max(ms) AS max_ms
    FROM timings
    WHERE ms IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, s.total_ms / nullif(whole.total_ms, 0) AS time_share
FROM stages AS s
LEFT JOIN stages AS whole ON whole.app_id = s.app_id AND whole.run_id = s.run_id AND whole.stage = 'triggerExecution'
