-- uses: levels
WITH figures AS (
    SELECT pollution_type, avg(pollution_level) AS mean, stddev_samp(pollution_level) AS deviation,
           min(pollution_level) AS low, max(pollution_level) AS high
    FROM levels
    GROUP BY ALL
)
SELECT sensor_id, pollution_type, window_start, pollution_level,
       if(low < high, (pollution_level - mean) / deviation, 0) AS z_score,
       if(low < high, (pollution_level - low) / (high - low), 0) AS scaled_level
FROM levels JOIN figures USING (pollution_type)
