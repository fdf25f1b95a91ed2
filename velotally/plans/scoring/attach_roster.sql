-- uses: current_entries
SELECT race_id, stage, r.category, bib, time_us, team FROM stage_results r JOIN current_entries USING (race_id, bib)
