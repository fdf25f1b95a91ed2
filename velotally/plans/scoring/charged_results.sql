-- uses: penalize_missing_time, stage_best
-- Every result with all its columns, its field's bests and its lap-adjusted time.
SELECT *,
       (time_us + CASE WHEN best_laps > 0 AND laps < best_laps
                       THEN (2 * (best_laps::HUGEINT - laps) * best_time_us + best_laps) // (2 * best_laps::HUGEINT)
                       ELSE 0 END)::BIGINT AS adjusted_us
FROM penalize_missing_time JOIN stage_best USING (race_id, stage, category)
