-- uses: charged_results
SELECT race_id, stage, category, bib, laps, time_us, best_time_us, best_laps, adjusted_us FROM charged_results
