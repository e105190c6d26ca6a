-- The haversine distance of every pair of sensors: the brute force that the spatial operators must equal.
-- uses: located_sites
SELECT a.sensor_id, b.sensor_id AS neighbour_id,
       round(2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.north - a.north) / 2), 2)
           + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2)
       ))))::BIGINT AS distance_m
FROM located_sites AS a JOIN located_sites AS b ON a.sensor_id <> b.sensor_id
