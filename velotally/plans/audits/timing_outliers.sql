WITH centred AS (
    SELECT race_id, stage, category, bib, time_us, median(time_us::DOUBLE) OVER field AS median_us
    FROM stage_results
    WHERE status IS NULL AND time_us IS NOT NULL
    WINDOW field AS (PARTITION BY race_id, stage, category)
    QUALIFY count(*) OVER field >= 5
)
SELECT *, median(abs(time_us - median_us)) OVER (PARTITION BY race_id, stage, category) AS mad_us,
       CASE WHEN time_us < median_us THEN 'fast' ELSE 'slow' END AS side
FROM centred
QUALIFY abs(time_us - median_us) > greatest(10 * mad_us, 600000000)
