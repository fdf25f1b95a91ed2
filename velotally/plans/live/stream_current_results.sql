-- uses: messages_in_force
SELECT race_id, stage, bib, msg_id, msg_type, category, laps, time_us, status
FROM messages_in_force
WHERE msg_type <> 'withdrawn'
