-- uses: distinct_messages
SELECT msg_id, race_id, stage, bib, msg_type, time_us, make_timestamp(sent_us) AS sent_at,
       make_timestamp(sent_us)::DATE AS sent_date, delay_us, delay_us > 600000000 AS late
FROM distinct_messages
