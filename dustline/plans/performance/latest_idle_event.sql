WITH idle AS (
    SELECT app_id, metric_id, run_id AS query_id, try_strptime(logged_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS idle_ts
    FROM query_metrics
    WHERE query_state = 'idle' AND idle_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY idle_ts DESC, metric_id DESC) = 1
),
tests AS (SELECT app_id, make_timestamp(epoch_us(max(started_at))) AS last_test_ts FROM load_tests GROUP BY app_id)
SELECT *, coalesce(idle_ts > last_test_ts, false) AS idle_since_test
FROM (SELECT DISTINCT app_id FROM query_metrics) LEFT JOIN idle USING (app_id) LEFT JOIN tests USING (app_id)
