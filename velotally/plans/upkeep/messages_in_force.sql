-- The latest message about each result.
SELECT *
FROM result_feed
QUALIFY row_number() OVER (PARTITION BY race_id, stage, bib ORDER BY sent_at DESC, msg_id DESC) = 1
