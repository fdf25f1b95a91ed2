-- uses: overall_times, stage_net_times, points_standings, current_entries
WITH times AS (
    SELECT race_id, category, bib, stage, method, team_method,
           CASE WHEN with_laps THEN adjusted_net_us ELSE net_us END AS time_us
    FROM (
        SELECT *, 'overall' AS method FROM overall_times
        UNION ALL BY NAME
        SELECT *, 'by_stage' AS method FROM stage_net_times
    ) JOIN races USING (race_id)
),
counted AS (
    SELECT race_id, t.category, team, time_us
    FROM times t
    JOIN current_entries USING (race_id, bib)
    JOIN team_quotas q ON q.category = t.category
    WHERE method = team_method AND team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, t.category, team, stage ORDER BY time_us) <= quota
)
SELECT race_id, 'individual' AS report, category AS title,
       row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, bib)::INT AS pos,
       bib::VARCHAR AS entrant, duration_text(time_us) AS score
FROM times
WHERE method = 'overall'
UNION ALL
SELECT race_id, 'points', category || '_' || award_type, pos, bib::VARCHAR, points::VARCHAR
FROM points_standings JOIN races USING (race_id)
UNION ALL
SELECT race_id, 'team', category,
       row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, team)::INT,
       team, duration_text(time_us)
FROM (SELECT race_id, category, team, sum(time_us)::BIGINT AS time_us FROM counted GROUP BY ALL)
