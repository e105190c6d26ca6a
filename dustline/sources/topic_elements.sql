-- Every element of every message in the input topic.
-- uses: topic_messages
WITH unnested AS (
    SELECT * EXCLUDE (doc, elements), unnest(elements) AS item, unnest(range(len(elements)))::INTEGER AS element_no
    FROM topic_messages
),
texts AS (
    SELECT *, item ->> '$.id' AS value_id, item ->> '$.value_type' AS value_type, item ->> '$.value' AS value
    FROM unnested
)
SELECT *,
       CASE WHEN regexp_full_match(value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(value AS FLOAT)) THEN try_cast(value AS FLOAT) END AS reading
FROM texts
