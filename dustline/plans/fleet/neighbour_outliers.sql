-- uses: levels, located_sites
WITH placed AS (SELECT levels.*, cell_lat, cell_lon FROM levels JOIN located_sites USING (sensor_id))
SELECT own.sensor_id, pollution_type, window_start, cell_lat, cell_lon, own.pollution_level,
       count(*) AS neighbours, avg(other.pollution_level) AS neighbour_mean,
       (own.pollution_level - neighbour_mean) / greatest(stddev_samp(other.pollution_level), 1) AS z_score
FROM placed AS own JOIN placed AS other USING (cell_lat, cell_lon, pollution_type, window_start)
WHERE own.sensor_id <> other.sensor_id
GROUP BY own.sensor_id, pollution_type, window_start, cell_lat, cell_lon, own.pollution_level
HAVING neighbours >= 3 AND abs(z_score) > 3
