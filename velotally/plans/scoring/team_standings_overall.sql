-- uses: team_totals
SELECT race_id, category, row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, team)::INT AS pos,
       team, counted, time_us, duration_text(time_us) AS time_text
FROM team_totals
