-- uses: levels, sensor_location_history
WITH first_stays AS (
    SELECT sensor_id, min(valid_from) AS since, arg_min(location_id, valid_from) AS location_id
    FROM sensor_location_history
    GROUP BY sensor_id
),
placed AS (
    SELECT l.sensor_id, pollution_type, window_start, pollution_level,
           CASE WHEN stay.location_id IS NOT NULL THEN 'observed'
                WHEN sensors.location_id IS NOT NULL AND (since IS NULL OR updated_at::TIMESTAMP < since) THEN 'register'
                WHEN since IS NOT NULL THEN 'first_observed'
                ELSE 'unknown' END AS location_source,
           CASE location_source WHEN 'observed' THEN stay.location_id
                                WHEN 'register' THEN sensors.location_id
                                ELSE first_stays.location_id END AS place
    FROM levels AS l
    ASOF LEFT JOIN sensor_location_history AS stay ON l.sensor_id = stay.sensor_id AND window_start >= valid_from
    LEFT JOIN sensors ON sensors.sensor_id = l.sensor_id
    LEFT JOIN first_stays ON first_stays.sensor_id = l.sensor_id
)
SELECT sensor_id, pollution_type, window_start, pollution_level, place AS location_id, location_source FROM placed
