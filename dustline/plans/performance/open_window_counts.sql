-- uses: windowed_readings
WITH spans AS (
    SELECT date_trunc('minute', min(ingest_ts)) AS opens, window_end + INTERVAL 5 MINUTE AS closes
    FROM windowed_readings
    WHERE event_ts <= ingest_ts
    GROUP BY sensor_id, pollution_type, window_end
),
minutes AS (
    SELECT minute_start, count(*) FILTER (minute_start = opens) AS opened, count(*) AS held
    FROM (SELECT opens, unnest(range(opens, closes, INTERVAL 1 MINUTE)) AS minute_start FROM spans)
    GROUP BY minute_start
)
SELECT date_trunc('hour', minute_start) AS hour_start, sum(opened)::BIGINT AS opened_windows,
       max(held) AS peak_open_windows
FROM minutes
GROUP BY hour_start
