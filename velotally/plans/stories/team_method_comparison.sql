-- uses: team_standings_overall, team_standings_by_stage
WITH full_teams AS (
    SELECT race_id, category, team, row_number() OVER (PARTITION BY race_id, category ORDER BY pos)::INT AS full_pos
    FROM team_standings_overall JOIN team_quotas USING (category)
    WHERE counted = quota
)
SELECT race_id, category, team, a.pos AS overall_pos, a.time_us AS overall_us,
       b.pos AS by_stage_pos, b.time_us AS by_stage_us, full_pos
FROM team_standings_overall a
LEFT JOIN full_teams USING (race_id, category, team)
FULL JOIN team_standings_by_stage b USING (race_id, category, team)
