-- uses: overall_times, current_entries
WITH placed AS (
    SELECT race_id, bib, t.category, team, net_us, adjusted_net_us,
           CASE WHEN team IS NOT NULL
                THEN row_number() OVER (PARTITION BY race_id, t.category, team ORDER BY net_us, bib)::INT
           END AS team_pos
    FROM overall_times t JOIN current_entries USING (race_id, bib)
)
SELECT placed.*, coalesce(team_pos <= quota, false) AS counts FROM placed LEFT JOIN team_quotas USING (category)
