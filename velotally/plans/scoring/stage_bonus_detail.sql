-- uses: stage_bonus
SELECT race_id, stage, category, bib, place, time_us, bonus_s
FROM stage_results LEFT JOIN stage_bonus USING (race_id, stage, bib)
