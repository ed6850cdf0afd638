WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS a, unnest(words[2:]) AS b,
           unnest(words[3:]) AS c, unnest(words[4:]) AS d, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d) AS shingle
    FROM runs WHERE place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), overlap AS (
    SELECT x.doc_id AS one, y.doc_id AS other, count(*) AS shared
    FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap
    JOIN sizes AS x ON x.doc_id = one JOIN sizes AS y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
