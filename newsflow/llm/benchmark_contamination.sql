WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, is_item
    FROM (
        SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
        UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM split WHERE is_item AND words <> [])
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), spans AS (
    SELECT doc_id, place, array_to_string(words[1:size], ' ') AS passage FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM spans JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
