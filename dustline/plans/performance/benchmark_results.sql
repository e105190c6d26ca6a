-- The benchmark lines that hold a result, typed.
WITH fields AS (SELECT *, [trim(part) FOR part IN string_split(line_text, ',')] AS f FROM benchmark_lines)
SELECT file_name, line_no, suite, try_cast(f[1] AS INTEGER) AS n_sensors, try_cast(f[2] AS INTEGER) AS msg_p_s,
       f[3]::DOUBLE AS p_extra, f[4]::DOUBLE AS p_missing, f[5]::DOUBLE AS p_wrong,
       f[6]::DOUBLE AS avg_ips, f[7]::DOUBLE AS avg_ops, f[8]::DOUBLE AS avg_batch_duration, nullif(f[9], '') AS run_id
FROM fields
WHERE regexp_full_match(
    line_text, ' *[+-]?\d+ *, *[+-]?\d+ *(, *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *){6}(,[^,]*)?'
)
  AND n_sensors IS NOT NULL AND msg_p_s IS NOT NULL
  AND list_bool_and([isfinite(try_cast(part AS DOUBLE)) FOR part IN f[3:8]])
