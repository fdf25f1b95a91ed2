-- uses: individual_standings
SELECT race_id, category, pos AS record_no, pos, bib, last_name, first_name, time_text FROM individual_standings
