-- uses: stored_measurements
WITH lags AS (
    SELECT sensor_id,
           max(epoch_us(event_ts)) OVER (ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - epoch_us(event_ts) AS lag_us
    FROM stored_measurements
    WHERE event_ts <= ingest_ts
),
counted AS (
    SELECT delay_seconds,
           (SELECT count(*) FROM lags) AS messages,
           (SELECT count(*) FROM lags WHERE lag_us > delay_seconds * 1e6) AS late_messages,
           (SELECT count(DISTINCT sensor_id) FROM lags WHERE lag_us > delay_seconds * 1e6) AS late_sensors
    FROM (SELECT unnest([0, 60, 120, 300, 900, 3600, 86400]) AS delay_seconds)
)
SELECT delay_seconds, messages, late_messages, late_messages / nullif(messages, 0) AS late_share, late_sensors
FROM counted
