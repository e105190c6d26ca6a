-- uses: stored_measurements
WITH newest AS (
    SELECT sensor_id, sensor.pin AS pin, sensor.sensor_type.id::BIGINT AS sensor_type_id, location_id, event_ts
    FROM stored_measurements
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, record_id DESC) = 1
),
changes AS (
    SELECT newest.*
    FROM newest LEFT JOIN sensors USING (sensor_id)
    WHERE updated_at IS NULL OR epoch_us(updated_at) < epoch_us(event_ts)
)
SELECT coalesce(c.sensor_id, s.sensor_id) AS sensor_id, coalesce(c.pin, s.pin) AS pin,
       coalesce(c.sensor_type_id, s.sensor_type_id) AS sensor_type_id,
       coalesce(c.location_id, s.location_id) AS location_id,
       coalesce(c.event_ts, make_timestamp(epoch_us(s.updated_at))) AS updated_at,
       CASE WHEN s.sensor_id IS NULL THEN 'insert'
            WHEN c.sensor_id IS NULL THEN 'keep'
            ELSE 'update' END AS merge_action
FROM sensors AS s FULL JOIN changes AS c ON c.sensor_id = s.sensor_id
