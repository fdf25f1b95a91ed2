-- Every result beside the best of its field, and with the charge for laps not ridden.
SELECT race_id, stage, category, bib, laps, time_us, best_time_us, best_laps, adjusted_us
FROM {charged_results}
