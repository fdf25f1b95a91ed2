-- uses: current_entries
WITH medals AS (
    SELECT season, team, count(*) FILTER (place = 1) AS firsts, count(*) FILTER (place = 2) AS seconds,
           count(*) FILTER (place = 3) AS thirds
    FROM (SELECT DISTINCT race_id, stage, category, bib, place FROM stage_results WHERE place IN (1, 2, 3))
    JOIN current_entries USING (race_id, bib)
    JOIN races USING (race_id)
    WHERE team IS NOT NULL
    GROUP BY ALL
)
SELECT season, team, rank() OVER (PARTITION BY season ORDER BY firsts DESC, seconds DESC, thirds DESC)::INT AS pos,
       firsts, seconds, thirds
FROM medals
