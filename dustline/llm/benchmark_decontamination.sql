-- Document words inside 13 consecutive words of a benchmark item, or inside a whole shorter item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), windows AS (
    SELECT is_item, id, size, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY is_item, id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + item.size)) AS place
    FROM windows document JOIN windows item USING (content)
    WHERE item.is_item AND NOT document.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
