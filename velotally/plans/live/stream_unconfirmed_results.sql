-- uses: distinct_messages
SELECT msg_id, race_id, stage, bib, make_timestamp(sent_us) AS sent_at, make_timestamp(sent_us + 1800000000) AS due_at
FROM distinct_messages p
WHERE msg_type = 'provisional'
  AND NOT EXISTS (
      SELECT 1
      FROM distinct_messages a
      WHERE a.race_id = p.race_id AND a.stage = p.stage AND a.bib = p.bib
        AND a.msg_type IN ('confirmed', 'corrected', 'withdrawn')
        AND a.sent_us BETWEEN p.sent_us AND p.sent_us + 1800000000
  )
