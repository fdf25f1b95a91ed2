WITH signings AS (
    SELECT uci_id, race_date, team AS to_team,
           lag(team) OVER (PARTITION BY uci_id ORDER BY race_date, entry_id) AS from_team
    FROM riders JOIN (SELECT race_id, min(stage_date) AS race_date FROM race_stages GROUP BY ALL) USING (race_id)
    WHERE uci_id IS NOT NULL AND team IS NOT NULL AND race_date IS NOT NULL
)
SELECT from_team, to_team, count(*) AS moves, count(DISTINCT uci_id) AS people,
       min(race_date) AS first_date, max(race_date) AS last_date
FROM signings
WHERE from_team <> to_team
GROUP BY ALL
