-- uses: levels
WITH anchored AS (
    SELECT *, window_start - to_minutes(5 * row_number() OVER (
               PARTITION BY sensor_id, pollution_type, pollution_level ORDER BY window_start
           )) AS anchor
    FROM levels
)
SELECT sensor_id, pollution_type, min(window_start) AS run_start, arg_max(window_end, window_start) AS run_end,
       count(*) AS windows, pollution_level AS stuck_level
FROM anchored
GROUP BY sensor_id, pollution_type, pollution_level, anchor
HAVING count(*) >= 12
