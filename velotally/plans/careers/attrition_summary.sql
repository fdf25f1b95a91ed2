WITH listings AS (
    SELECT race_id, stage, category, bib, min(status) FILTER (status IN ('DNF', 'DNS')) AS status
    FROM stage_results
    GROUP BY ALL
)
SELECT ['season_category', 'season', 'category', 'total'][grouping(season, category) + 1] AS level,
       season, category, count(*) AS listed,
       count(*) FILTER (status = 'DNF') AS dnf, count(*) FILTER (status = 'DNS') AS dns,
       dnf / nullif(listed - dns, 0) AS abandon_rate
FROM listings JOIN races USING (race_id)
GROUP BY CUBE (season, category)
HAVING listed > 0
