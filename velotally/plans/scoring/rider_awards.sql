-- uses: match_awards, current_entries
SELECT a.*, first_name, last_name, team FROM match_awards a JOIN current_entries USING (race_id, bib)
