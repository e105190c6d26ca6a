-- uses: level_examples
WITH dated AS (SELECT *, window_start::DATE AS test_date FROM level_examples),
fits AS (
    SELECT pollution_type, test_date, count(*) AS train_examples,
           regr_intercept(target_level, pollution_level) AS intercept,
           regr_slope(target_level, pollution_level) AS slope
    FROM (SELECT DISTINCT pollution_type, test_date FROM dated) JOIN level_examples USING (pollution_type)
    WHERE window_start + INTERVAL 1 HOUR < test_date
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(pollution_level) < max(pollution_level)
),
errors AS (
    SELECT *, target_level - intercept - slope * pollution_level AS miss,
           target_level - pollution_level AS baseline_miss
    FROM fits JOIN dated USING (pollution_type, test_date)
)
SELECT pollution_type, test_date, train_examples, count(*) AS test_examples,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       sqrt(avg(baseline_miss * baseline_miss)) AS baseline_rmse, avg(abs(baseline_miss)) AS baseline_mae
FROM errors
GROUP BY ALL
