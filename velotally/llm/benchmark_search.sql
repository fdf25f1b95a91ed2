-- Scores every document against every item, term by term.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT DISTINCT true AS is_item, item_id, text FROM benchmark)
), corpus AS (
    SELECT count(*) AS documents, sum(len(terms))::BIGINT AS terms
    FROM texts WHERE NOT is_item AND len(terms) > 0
), postings AS (
    SELECT text_no, doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        25 + (75 * n * (SELECT documents FROM corpus)) // (SELECT terms FROM corpus) AS m
    FROM (
        SELECT text_no, doc_id, len(terms) AS n, unnest(terms) AS term FROM texts WHERE NOT is_item)
    GROUP BY text_no, doc_id, n, term
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * (SELECT documents FROM corpus) + 2)::DOUBLE / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest(terms) AS term FROM texts WHERE is_item) JOIN postings USING (term)
    GROUP BY item_id, text_no, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
