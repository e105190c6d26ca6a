-- Spark drops late rows by the watermark that the batch before began with, which is that of two days back.
-- uses: windowed_readings
WITH plausible AS (SELECT *, ingest_ts::DATE AS batch_date FROM windowed_readings WHERE event_ts <= ingest_ts),
marks AS (
    SELECT batch_date, max(max(event_ts)) OVER (ORDER BY batch_date) - INTERVAL 5 MINUTE AS watermark
    FROM plausible
    GROUP BY batch_date
),
batches AS (SELECT batch_date, lag(watermark, 2) OVER (ORDER BY batch_date) AS closed_until FROM marks)
SELECT sensor_id, pollution_type, window_start, window_end, count(*) AS readings, avg(reading) AS pollution_level
FROM plausible JOIN batches USING (batch_date)
WHERE coalesce(window_end > closed_until, true) AND window_end <= (SELECT max(watermark) FROM marks)
GROUP BY ALL
