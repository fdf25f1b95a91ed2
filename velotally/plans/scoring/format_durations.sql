SELECT race_id, stage, bib, time_us, duration_text(time_us) AS time_text FROM stage_results
