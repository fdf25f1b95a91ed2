-- Each registered rider's net times, place within the team, and whether the time counts.
WITH members AS (
    -- A team is numbered second by second, so that a huge one is shared by many tasks.
    SELECT race_id, bib, category, team, net_us, adjusted_net_us,
        struct(struct(race_id, category, team) AS squad, net_us DIV 1000000 AS second) AS slice
    FROM {overall_times} JOIN {registered_riders} USING (race_id, bib)
), slices AS (
    SELECT slice,
        sum(riders) OVER (PARTITION BY slice.squad ORDER BY slice.second) - riders AS ahead
    FROM (SELECT slice, count(*) AS riders FROM members GROUP BY slice)
), placed AS (
    SELECT race_id, bib, category, team, net_us, adjusted_net_us,
        CASE WHEN team IS NOT NULL
            THEN int(ahead + row_number() OVER (PARTITION BY slice ORDER BY net_us, bib))
        END AS team_pos
    FROM members LEFT JOIN slices USING (slice)
)
SELECT race_id, bib, category, team, net_us, adjusted_net_us, team_pos,
    coalesce(team_pos <= quota, false) AS counts
FROM placed
LEFT JOIN (SELECT category, max(quota) AS quota FROM {team_quotas} GROUP BY category)
    USING (category)
