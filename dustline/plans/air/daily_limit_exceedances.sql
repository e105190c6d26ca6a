-- uses: daily_levels_incremental
SELECT sensor_id, pollution_type, count(*) AS valid_days, count(*) FILTER (mean_level > daily_limit) AS exceedance_days,
       max(level_date) FILTER (mean_level > daily_limit) AS last_exceedance, max(mean_level) AS worst_daily_mean
FROM daily_levels_incremental
JOIN (VALUES ('P1', 50), ('P2', 25)) AS limits (pollution_type, daily_limit) USING (pollution_type)
WHERE windows >= 216
GROUP BY ALL
