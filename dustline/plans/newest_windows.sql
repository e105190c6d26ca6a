-- The newest version of every stored window.
SELECT sensor_id, pollution_type, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       CASE WHEN isfinite(pollution_level) THEN pollution_level END AS pollution_level,
       make_timestamp(epoch_us(publish_ts)) AS publish_ts
FROM report_history AS h
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, pollution_type, h.window_start ORDER BY record_id DESC) = 1
