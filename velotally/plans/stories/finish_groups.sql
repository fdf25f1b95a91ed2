WITH finishers AS (FROM stage_results WHERE status IS NULL AND laps IS NOT NULL AND time_us IS NOT NULL),
gaps AS (
    SELECT *, time_us - lag(time_us) OVER (PARTITION BY race_id, stage, category, laps ORDER BY time_us) AS gap
    FROM (SELECT DISTINCT race_id, stage, category, laps, time_us FROM finishers)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1000000) OVER (
               PARTITION BY race_id, stage, category, laps ORDER BY time_us) AS group_no
    FROM gaps
)
SELECT race_id, stage, category, laps, group_no::INT AS group_no, count(DISTINCT bib) AS riders,
       min(time_us) AS first_us, max(time_us) AS last_us,
       min(time_us) - lag(max(time_us)) OVER (PARTITION BY race_id, stage, category, laps ORDER BY group_no) AS gap_us
FROM finishers JOIN numbered USING (race_id, stage, category, laps, time_us)
GROUP BY race_id, stage, category, laps, group_no
