-- uses: penalize_missing_time
SELECT race_id, stage, category, min(time_us) AS best_time_us, max(laps) AS best_laps
FROM penalize_missing_time
GROUP BY ALL
