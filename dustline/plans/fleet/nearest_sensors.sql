-- uses: sensor_distances
SELECT sensor_id, neighbour_id,
       (row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, neighbour_id))::INTEGER AS neighbour_rank,
       distance_m
FROM sensor_distances
WHERE distance_m <= 5000
QUALIFY neighbour_rank <= 5
