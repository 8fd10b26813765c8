-- DuckDB SQL that states the result by comparing all documents that share a shingle.
WITH RECURSIVE
split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([
               array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))
           ]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reach JOIN links USING (doc_id)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(origin) AS component_id
FROM reach
GROUP BY doc_id
