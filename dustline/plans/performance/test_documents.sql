-- Each load test with every progress document that was logged while it ran.
-- uses: progress_documents
SELECT t.*, d.* EXCLUDE (app_id)
FROM load_tests AS t
JOIN progress_documents AS d
  ON d.app_id = t.app_id AND epoch_us(d.logged_ts) - epoch_us(t.started_at) BETWEEN 1 AND 300000000
