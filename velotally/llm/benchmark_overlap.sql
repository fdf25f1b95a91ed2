-- Compares every run of words in every document with every window of every item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT text_no, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts)
), windows AS (
    SELECT item_id, word, ahead AS phrase FROM runs WHERE is_item AND (len(ahead) = 10 OR start = 0)
), hits AS (
    SELECT text_no, count(DISTINCT pos) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT text_no, windows.item_id, unnest(range(start, start + len(phrase))) AS pos
        FROM runs JOIN windows USING (word)
        WHERE NOT is_item AND ahead[1 : len(phrase)] = phrase)
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
