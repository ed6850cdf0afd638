WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT is_item, id, row_number() OVER () AS text_no, words FROM split
), placed AS (
    SELECT is_item, id, text_no, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM placed
), phrases AS (
    SELECT is_item, id, place, width, array_to_string(following[:width], ' ') AS phrase
    FROM ahead JOIN widths ON len(following) >= width
    WHERE NOT is_item OR width = least(n_words, 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM phrases AS d JOIN phrases AS i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
