-- uses: stage_net_times, current_entries
SELECT t.category, race_id, team, stage, bib, net_us AS time_us,
       row_number() OVER (PARTITION BY race_id, t.category, team, stage ORDER BY net_us, bib)::INT AS team_pos,
       quota
FROM stage_net_times t
JOIN current_entries USING (race_id, bib)
JOIN team_quotas q ON q.category = t.category
WHERE team IS NOT NULL
QUALIFY team_pos <= quota
