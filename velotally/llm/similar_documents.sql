-- Counts the common shingles of every two documents, and follows the links to their end.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT text_no, doc_id,
        concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM (
        SELECT text_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts)
    WINDOW onwards AS (PARTITION BY text_no ORDER BY start)
    QUALIFY start = 0 OR lead(word, 2) OVER onwards IS NOT NULL
), held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.text_no, b.text_no AS other_no, b.doc_id AS other_id,
        count(*) = a.size AND a.size = b.size AS same
    FROM held a JOIN held b USING (shingle)
    WHERE a.text_no <> b.text_no
    GROUP BY a.text_no, b.text_no, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT text_no, doc_id AS reached_id FROM texts
    UNION
    SELECT other_no, reached_id FROM reached JOIN links USING (text_no)
), components AS (
    SELECT text_no, min(reached_id) AS component_id FROM reached GROUP BY text_no
), neighbours AS (
    SELECT text_no, count(*) AS n_links, min(other_id) FILTER (same) AS twin
    FROM links GROUP BY text_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links,
    least(doc_id, twin) AS same_as
FROM texts
JOIN components USING (text_no)
LEFT JOIN (SELECT DISTINCT text_no, size FROM held) USING (text_no)
LEFT JOIN neighbours USING (text_no)
