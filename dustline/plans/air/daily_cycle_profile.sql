-- uses: levels, sites
WITH placed AS (
    SELECT levels.*, coalesce(country, 'unknown') AS country FROM levels LEFT JOIN sites USING (sensor_id)
),
overall AS (SELECT country, pollution_type, avg(pollution_level) AS usual FROM placed GROUP BY ALL)
SELECT country, pollution_type, isodow(window_start) >= 6 AS is_weekend, hour(window_start)::INTEGER AS hour_of_day,
       count(*) AS windows, avg(pollution_level) AS mean_level, median(pollution_level) AS median_level,
       avg(pollution_level) / nullif(any_value(usual), 0) AS relative_level
FROM placed JOIN overall USING (country, pollution_type)
GROUP BY ALL
