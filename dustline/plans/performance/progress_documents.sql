-- The metric documents about a batch that have a readable time.
SELECT * REPLACE (CASE WHEN isfinite(input_rps) THEN input_rps END AS input_rps,
                  CASE WHEN isfinite(processed_rps) THEN processed_rps END AS processed_rps),
       try_strptime(logged_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS logged_ts
FROM query_metrics
WHERE query_state IS NULL AND logged_ts IS NOT NULL
