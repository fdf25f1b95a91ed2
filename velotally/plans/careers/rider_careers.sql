-- uses: personal_results
WITH rides AS (FROM personal_results JOIN races USING (race_id)),
runs AS (
    SELECT uci_id, count(DISTINCT season) AS seasons
    FROM (SELECT *, season - dense_rank() OVER (PARTITION BY uci_id ORDER BY season) AS run FROM rides)
    GROUP BY uci_id, run
)
SELECT uci_id, count(DISTINCT race_id) AS races, count(DISTINCT (race_id, stage)) AS stages,
       count(DISTINCT (race_id, stage)) FILTER (place = 1) AS wins,
       count(DISTINCT (race_id, stage)) FILTER (place IN (1, 2, 3)) AS podiums,
       count(DISTINCT (race_id, stage)) FILTER (status = 'DNF') AS abandons,
       min(season) AS first_season, max(season) AS last_season, max(seasons)::INT AS longest_run
FROM rides JOIN runs USING (uci_id)
GROUP BY uci_id
