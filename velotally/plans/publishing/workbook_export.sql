-- uses: team_standings_overall
SELECT race_id, dense_rank() OVER (PARTITION BY race_id ORDER BY category)::INT AS sheet_idx,
       category AS title, pos + 3 AS row_no, team, time_text
FROM team_standings_overall
