-- uses: distinct_messages
WITH gaps AS (
    SELECT *, sent_us - lag(sent_us) OVER (PARTITION BY race_id, stage ORDER BY sent_us) AS silence
    FROM distinct_messages
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 900000000) OVER (PARTITION BY race_id, stage ORDER BY sent_us) AS burst
    FROM gaps
)
SELECT race_id, stage, make_timestamp(min(sent_us)) AS first_at, make_timestamp(max(sent_us)) AS last_at,
       count(*) AS messages, count(DISTINCT bib) AS riders
FROM numbered
GROUP BY race_id, stage, burst
