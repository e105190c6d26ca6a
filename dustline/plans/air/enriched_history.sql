-- uses: levels, sites
SELECT sensor_id, pollution_type, window_start, pollution_level, sites.sensor_id IS NOT NULL AS registered,
       type_name, manufacturer, location_id, country, indoor, north AS latitude, east AS longitude, height AS altitude
FROM levels LEFT JOIN sites USING (sensor_id) LEFT JOIN sensor_types USING (sensor_type_id)
