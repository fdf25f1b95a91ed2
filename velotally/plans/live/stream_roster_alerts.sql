-- uses: distinct_messages, current_entries
SELECT race_id, bib, CASE WHEN entry_id IS NULL THEN 'unregistered' ELSE 'not_approved' END AS problem,
       msg_id, stage, make_timestamp(sent_us) AS sent_at
FROM distinct_messages LEFT JOIN current_entries USING (race_id, bib)
WHERE approved IS DISTINCT FROM 'Ja'
QUALIFY row_number() OVER (PARTITION BY race_id, bib ORDER BY sent_us, msg_id) = 1
