-- uses: personal_results
WITH finished AS (
    SELECT uci_id, race_id, stage, stage_date, min(place) AS place
    FROM personal_results JOIN race_stages USING (race_id, stage)
    WHERE place IS NOT NULL AND stage_date IS NOT NULL
    GROUP BY ALL
)
SELECT uci_id, d.stage_date, count(*) AS finishes, avg(place) AS mean_place, min(place) AS best_place
FROM (SELECT DISTINCT uci_id, stage_date FROM finished) d JOIN finished f USING (uci_id)
WHERE f.stage_date BETWEEN d.stage_date - 364 AND d.stage_date
GROUP BY ALL
