-- uses: daily_levels_incremental, sites
WITH placed AS (
    SELECT d.*, coalesce(country, 'unknown') AS country
    FROM daily_levels_incremental AS d LEFT JOIN sites USING (sensor_id)
    WHERE windows >= 12
)
SELECT country, pollution_type, level_date, (row_number() OVER contest)::INTEGER AS sensor_rank,
       sensor_id, windows, mean_level, alert_windows
FROM placed
WINDOW contest AS (PARTITION BY country, pollution_type, level_date ORDER BY mean_level DESC, sensor_id)
QUALIFY sensor_rank <= 10
