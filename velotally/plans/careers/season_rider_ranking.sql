-- uses: individual_standings, current_entries
SELECT season, s.category, uci_id,
       rank() OVER (PARTITION BY season, s.category ORDER BY sum(11 - s.pos) DESC)::INT AS pos,
       sum(11 - s.pos)::BIGINT AS points, count(*) AS top_tens, count(*) FILTER (s.pos = 1) AS wins
FROM individual_standings s JOIN current_entries USING (race_id, bib) JOIN races USING (race_id)
WHERE s.pos <= 10 AND uci_id IS NOT NULL
GROUP BY season, s.category, uci_id
