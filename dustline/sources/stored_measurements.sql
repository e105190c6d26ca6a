-- The stored measurements, with times in UTC and the two ids at the top level.
SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts),
       sensor.id AS sensor_id, location.id::BIGINT AS location_id
FROM measurements
