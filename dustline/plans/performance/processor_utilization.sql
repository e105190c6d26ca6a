-- uses: progress_documents
WITH timed AS (
    SELECT app_id, run_id, epoch_ms(logged_ts) AS began, epoch_ms(logged_ts) + greatest(max(batch_duration), 0) AS ended
    FROM progress_documents
    GROUP BY app_id, run_id, logged_ts
),
hours AS (
    SELECT app_id, run_id, born, died, 3600000 * unnest(range(born // 3600000, died // 3600000 + 1)) AS hour
    FROM (SELECT app_id, run_id, min(began) AS born, max(ended) AS died FROM timed GROUP BY ALL)
)
SELECT app_id, run_id, epoch_ms(hour) AS hour_start,
       count(*) FILTER (began < ended AND began BETWEEN hour AND hour + 3599999) AS batches,
       sum(greatest(least(ended, hour + 3600000) - greatest(began, hour), 0))::BIGINT AS busy_ms,
       least(died, hour + 3600000) - greatest(born, hour) AS elapsed_ms, busy_ms / elapsed_ms AS utilization
FROM hours JOIN timed USING (app_id, run_id)
GROUP BY app_id, run_id, hour, born, died
HAVING elapsed_ms > 0
