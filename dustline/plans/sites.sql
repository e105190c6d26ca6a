-- Every registered sensor with its location, and the coordinates as numbers.
WITH numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(latitude AS DOUBLE)) THEN try_cast(latitude AS DOUBLE) END AS north,
           CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(longitude AS DOUBLE)) THEN try_cast(longitude AS DOUBLE) END AS east,
           CASE WHEN regexp_full_match(altitude, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(altitude AS DOUBLE)) THEN try_cast(altitude AS DOUBLE) END AS height
    FROM sensors LEFT JOIN locations USING (location_id)
)
SELECT * REPLACE (CASE WHEN abs(north) <= 90 THEN north END AS north, CASE WHEN abs(east) <= 180 THEN east END AS east)
FROM numbers
