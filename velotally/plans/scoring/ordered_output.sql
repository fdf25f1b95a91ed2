-- uses: overall_net_time
SELECT * FROM overall_net_time ORDER BY race_id, category, time_us, bib
