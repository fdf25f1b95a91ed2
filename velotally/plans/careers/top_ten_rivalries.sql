-- uses: personal_results
WITH top_tens AS (
    SELECT race_id, stage, category, uci_id, min(place) AS place
    FROM personal_results
    WHERE place BETWEEN 1 AND 10
    GROUP BY ALL
)
SELECT a.uci_id AS uci_a, b.uci_id AS uci_b, count(*) AS meetings, count(DISTINCT race_id) AS races,
       count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (b.place < a.place) AS b_ahead
FROM top_tens a JOIN top_tens b USING (race_id, stage, category)
WHERE a.uci_id < b.uci_id
GROUP BY ALL
HAVING count(DISTINCT race_id) >= 2
