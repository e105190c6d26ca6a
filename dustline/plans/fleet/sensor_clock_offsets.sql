-- uses: stored_measurements
WITH skews AS (
    SELECT sensor_id, (epoch_us(event_ts) - epoch_us(ingest_ts)) / 1e6 AS skew
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
),
medians AS (
    SELECT sensor_id, median(skew) AS median_skew_s, floor(median_skew_s / 3600 + 0.5)::INTEGER AS offset_hours
    FROM skews
    GROUP BY sensor_id
)
SELECT sensor_id, count(*) AS messages, median_skew_s, offset_hours, count(*) FILTER (skew > 0) AS future_messages,
       count(*) FILTER (skew - 3600::BIGINT * offset_hours < -300) AS delayed_messages
FROM skews JOIN medians USING (sensor_id)
GROUP BY ALL
