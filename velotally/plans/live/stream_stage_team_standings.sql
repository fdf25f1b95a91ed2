-- uses: stream_current_results, current_entries
WITH counting AS (
    SELECT race_id, stage, r.category, team, coalesce(time_us, 32400000000) AS counted_us
    FROM stream_current_results r
    JOIN current_entries USING (race_id, bib)
    JOIN team_quotas q ON q.category = r.category
    WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, stage, r.category, team ORDER BY counted_us) <= quota
)
SELECT race_id, stage, category, team,
       row_number() OVER (PARTITION BY race_id, stage, category ORDER BY sum(counted_us), team)::INT AS pos,
       count(*) AS counted, sum(counted_us)::BIGINT AS time_us
FROM counting
GROUP BY race_id, stage, category, team
