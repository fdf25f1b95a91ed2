-- uses: individual_standings
SELECT season, count(DISTINCT s.race_id) AS races, count(bib) AS riders,
       coalesce(sum(time_us), 0)::BIGINT AS time_us,
       CASE WHEN row_number() OVER (ORDER BY season) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS finished_in_run
FROM races r LEFT JOIN individual_standings s ON s.race_id = r.race_id
GROUP BY season
