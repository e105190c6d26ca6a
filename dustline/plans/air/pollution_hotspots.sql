-- uses: hourly_levels, located_sites, sensor_distances
WITH RECURSIVE alerting AS (
    SELECT hour_start, sensor_id, max(peak) AS peak
    FROM hourly_levels JOIN located_sites USING (sensor_id)
    WHERE peak > 100
    GROUP BY ALL
),
reached AS (
    SELECT hour_start, sensor_id, sensor_id AS member, peak FROM alerting
    UNION
    SELECT r.hour_start, r.sensor_id, a.sensor_id, a.peak
    FROM reached AS r
    JOIN sensor_distances AS d ON d.sensor_id = r.member AND d.distance_m <= 2000
    JOIN alerting AS a ON a.sensor_id = d.neighbour_id AND a.hour_start = r.hour_start
)
SELECT hour_start, sensor_id, min(member) AS hotspot_id, count(*) AS hotspot_sensors, max(peak) AS hotspot_peak
FROM reached
GROUP BY ALL
