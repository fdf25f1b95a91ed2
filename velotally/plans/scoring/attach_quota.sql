-- uses: overall_with_team
SELECT category, race_id, team, bib, time_us, quota FROM overall_with_team JOIN team_quotas USING (category)
