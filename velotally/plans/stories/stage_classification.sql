WITH best_rides AS (
    SELECT *
    FROM stage_results
    WHERE status IS NULL AND laps IS NOT NULL AND time_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, stage, category, bib ORDER BY laps DESC, time_us) = 1
)
SELECT race_id, stage, category, bib, (rank() OVER field)::INT AS pos, laps, time_us,
       first(laps) OVER field - laps AS laps_down,
       CASE WHEN laps = first(laps) OVER field THEN time_us - first(time_us) OVER field END AS gap_us
FROM best_rides
WINDOW field AS (PARTITION BY race_id, stage, category ORDER BY laps DESC, time_us)
