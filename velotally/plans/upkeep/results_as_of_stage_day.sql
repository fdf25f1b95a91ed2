-- uses: messages_in_force
WITH known AS (
    SELECT f.*
    FROM result_feed f JOIN race_stages USING (race_id, stage)
    WHERE epoch_us(received_at) < epoch_us((stage_date + 1)::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY race_id, stage, bib ORDER BY sent_at DESC, msg_id DESC) = 1
)
SELECT race_id, stage, bib, k.msg_id, k.category, k.laps, k.time_us, k.status,
       f.msg_type = 'withdrawn'
       OR (k.category, k.laps, k.time_us, k.status) IS DISTINCT FROM (f.category, f.laps, f.time_us, f.status)
       AS changed_later
FROM known k JOIN messages_in_force f USING (race_id, stage, bib)
WHERE k.msg_type <> 'withdrawn'
