-- uses: charged_results
SELECT race_id, stage, category, bib, with_laps,
       CASE WHEN with_laps THEN adjusted_us - time_us ELSE 0 END AS charge_us,
       CASE WHEN with_laps THEN adjusted_us ELSE time_us END AS time_us
FROM charged_results JOIN races USING (race_id)
