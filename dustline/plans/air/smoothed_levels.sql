-- uses: levels
WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_start) OVER series + INTERVAL 1 HOUR, true) AS begins
    FROM levels
    WINDOW series AS (PARTITION BY sensor_id, pollution_type ORDER BY window_start)
),
segmented AS (
    SELECT *, max(window_start) FILTER (begins) OVER series AS segment_start
    FROM marked
    WINDOW series AS (PARTITION BY sensor_id, pollution_type ORDER BY window_start)
)
SELECT sensor_id, pollution_type, window_start, pollution_level, segment_start,
       list_reduce(list(pollution_level) OVER so_far, lambda s, x: 0.2 * x + 0.8 * s) AS smoothed_level
FROM segmented
WINDOW so_far AS (PARTITION BY sensor_id, pollution_type, segment_start ORDER BY window_start)
