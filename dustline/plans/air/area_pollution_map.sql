-- uses: hourly_levels, located_sites
SELECT cell_lat, cell_lon, pollution_type, hour_start, count(*) AS sensors,
       median(mean_level) AS median_level, max(mean_level) AS max_level
FROM hourly_levels JOIN located_sites USING (sensor_id)
WHERE indoor IS NOT TRUE
GROUP BY ALL
