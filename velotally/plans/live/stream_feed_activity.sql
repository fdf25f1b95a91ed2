-- uses: distinct_messages
SELECT race_id, stage, time_bucket(INTERVAL 10 MINUTE, make_timestamp(sent_us)) AS period_start,
       count(*) AS messages, count(*) FILTER (msg_type = 'corrected') AS corrections,
       count(*) FILTER (msg_type = 'withdrawn') AS withdrawals, max(delay_us) AS max_delay_us
FROM distinct_messages
GROUP BY ALL
