-- uses: levels, sensor_distances
WITH offered AS (
    SELECT d.sensor_id, pollution_type, window_start, avg(pollution_level) AS around
    FROM sensor_distances AS d JOIN levels ON levels.sensor_id = d.neighbour_id
    WHERE distance_m <= 2000
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT sensor_id, pollution_type, count(*) AS windows, avg(pollution_level) AS sensor_mean,
       avg(around) AS reference_mean, CASE WHEN reference_mean > 0 THEN sensor_mean / reference_mean END AS bias_ratio,
       coalesce(bias_ratio > 2 OR bias_ratio < 0.5, false) AS is_biased
FROM levels JOIN offered USING (sensor_id, pollution_type, window_start)
GROUP BY sensor_id, pollution_type
HAVING count(*) >= 12
