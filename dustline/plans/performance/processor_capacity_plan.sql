-- uses: test_documents
WITH outcomes AS (
    SELECT app_id, avg(processed_rps) AS ops, ops > 0 AND ops >= 0.95::DOUBLE * avg(input_rps) AS sustained
    FROM test_documents
    WHERE p_extra = 0 AND p_missing = 0 AND p_wrong = 0 AND input_rps IS NOT NULL AND processed_rps IS NOT NULL
    GROUP BY app_id, test_id
)
SELECT app_id, count(*) AS tests, count(*) FILTER (sustained) AS sustained_tests,
       max(ops) FILTER (sustained) AS sustained_rps, ceil(10000 / sustained_rps)::BIGINT AS processors_needed
FROM outcomes
GROUP BY app_id
