-- uses: hourly_levels
WITH RECURSIVE pairs AS (
    SELECT sensor_id, pollution_type, h.hour_start, h.mean_level AS newer, back.mean_level AS older
    FROM hourly_levels AS h JOIN hourly_levels AS back USING (sensor_id, pollution_type)
    WHERE back.hour_start = h.hour_start - INTERVAL 1 HOUR
),
moments AS (
    SELECT pollution_type, avg(mean_level) AS y, avg(newer) AS u, avg(older) AS v,
           var_pop(newer) AS uu, var_pop(older) AS vv, covar_pop(newer, older) AS uv,
           covar_pop(newer, mean_level) AS uy, covar_pop(older, mean_level) AS vy
    FROM pairs JOIN hourly_levels AS third USING (sensor_id, pollution_type)
    WHERE third.hour_start = pairs.hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
),
fits AS (
    SELECT pollution_type, (uy * vv - vy * uv) / (uu * vv - uv * uv) AS b,
           (vy * uu - uy * uv) / (uu * vv - uv * uv) AS c, y - b * u - c * v AS a
    FROM moments
    WHERE uu * vv - uv * uv > 1e-12 * uu * vv
),
steps AS (
    SELECT pairs.*, 0 AS hours_ahead
    FROM pairs
    JOIN (SELECT sensor_id, pollution_type, max(hour_start) AS hour_start FROM hourly_levels GROUP BY ALL)
    USING (sensor_id, pollution_type, hour_start)
    UNION ALL
    SELECT sensor_id, pollution_type, hour_start + INTERVAL 1 HOUR, a + b * newer + c * older, newer, hours_ahead + 1
    FROM steps JOIN fits USING (pollution_type)
    WHERE hours_ahead < 6
)
SELECT sensor_id, pollution_type, hours_ahead, hour_start AS forecast_hour, newer AS predicted
FROM steps
WHERE hours_ahead > 0
