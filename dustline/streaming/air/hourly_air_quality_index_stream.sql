-- Each sub-index gains 25 points over each of the four stretches between its breakpoints.
-- uses: dust_readings
WITH means AS (
    SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start,
           avg(reading) FILTER (pollution_type = 'P1') AS p1_mean,
           avg(reading) FILTER (pollution_type = 'P2') AS p2_mean
    FROM dust_readings
    GROUP BY ALL
),
indexed AS (
    SELECT *,
           list_sum([25 * least(greatest((p1_mean - s[1]) / (s[2] - s[1]), 0), 1)
                     FOR s IN [[0, 25], [25, 50], [50, 90], [90, 180]] IF p1_mean IS NOT NULL]) AS coarse,
           list_sum([25 * least(greatest((p2_mean - s[1]) / (s[2] - s[1]), 0), 1)
                     FOR s IN [[0, 15], [15, 30], [30, 55], [55, 110]] IF p2_mean IS NOT NULL]) AS fine
    FROM means
)
SELECT * EXCLUDE (coarse, fine), greatest(coarse, fine) AS air_index,
       if(coarse IS NULL OR fine - coarse >= 1e-9, 'P2', 'P1') AS dominant_type
FROM indexed
