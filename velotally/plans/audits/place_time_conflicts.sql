WITH placed AS (
    SELECT DISTINCT race_id, stage, category, bib, place, laps, time_us
    FROM stage_results
    WHERE status IS NULL AND place IS NOT NULL AND laps IS NOT NULL AND time_us IS NOT NULL
),
slowest AS (SELECT race_id, stage, category, laps, place, max(time_us) AS time_us FROM placed GROUP BY ALL)
SELECT p.*, a.place AS ahead_place, a.time_us AS ahead_time_us
FROM placed p
ASOF JOIN slowest a
  ON a.race_id = p.race_id AND a.stage = p.stage AND a.category = p.category AND a.laps = p.laps
 AND p.place > a.place
WHERE p.time_us < a.time_us
