-- uses: messages_in_force
SELECT race_id, stage, bib, category, place, laps, time_us, status, 'kept' AS origin
FROM stage_results ANTI JOIN messages_in_force USING (race_id, stage, bib)
UNION ALL
SELECT race_id, stage, bib, category, NULL, laps, time_us, status, coalesce(origin, 'inserted')
FROM messages_in_force
LEFT JOIN (SELECT DISTINCT race_id, stage, bib, 'updated' AS origin FROM stage_results) USING (race_id, stage, bib)
WHERE msg_type <> 'withdrawn'
