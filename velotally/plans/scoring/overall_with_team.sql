-- uses: overall_times_with_team
SELECT race_id, category, team, bib, net_us AS time_us FROM overall_times_with_team
