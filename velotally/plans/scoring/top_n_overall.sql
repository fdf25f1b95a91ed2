-- uses: overall_times_with_team
SELECT category, race_id, team, bib, net_us AS time_us, team_pos, quota
FROM overall_times_with_team JOIN team_quotas USING (category)
WHERE counts
