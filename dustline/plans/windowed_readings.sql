-- Each stored dust reading once for each of its three report windows.
-- uses: dust_readings
SELECT *, window_start + INTERVAL 15 MINUTE AS window_end
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM dust_readings
)
