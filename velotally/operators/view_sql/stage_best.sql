-- The lowest time and the most laps per stage and category, not always by the same rider.
SELECT race_id, stage, category,
    min(coalesce(time_us, {penalty_us})) AS best_time_us, max(laps) AS best_laps
FROM {stage_results}
GROUP BY race_id, stage, category
