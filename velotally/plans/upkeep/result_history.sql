-- uses: distinct_messages
WITH events AS (
    SELECT *
    FROM distinct_messages
    WINDOW sent AS (PARTITION BY race_id, stage, bib ORDER BY sent_us, msg_id)
    QUALIFY msg_type = 'withdrawn'
         OR coalesce(lag(msg_type) OVER sent, 'withdrawn') = 'withdrawn'
         OR lag((category, laps, time_us, status)) OVER sent IS DISTINCT FROM (category, laps, time_us, status)
)
SELECT race_id, stage, bib, (count(*) FILTER (msg_type <> 'withdrawn') OVER sent)::INT AS version,
       category, laps, time_us, status,
       make_timestamp(sent_us) AS valid_from, make_timestamp(lead(sent_us) OVER sent) AS valid_to
FROM events
WINDOW sent AS (PARTITION BY race_id, stage, bib ORDER BY sent_us, msg_id)
QUALIFY msg_type <> 'withdrawn'
