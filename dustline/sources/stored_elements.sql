-- Every element of every stored measurement.
-- uses: stored_measurements
WITH unnested AS (
    SELECT * EXCLUDE (sensordatavalues), unnest(sensordatavalues) AS item,
           unnest(range(len(sensordatavalues))) AS element_no
    FROM stored_measurements
)
SELECT * EXCLUDE (item), item.value_type AS value_type, item.value AS value,
       CASE WHEN regexp_full_match(item.value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(item.value AS FLOAT)) THEN try_cast(item.value AS FLOAT) END::DOUBLE AS reading
FROM unnested
