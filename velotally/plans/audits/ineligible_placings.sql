-- uses: current_entries
SELECT race_id, stage, p.category, award_type, lap, p.place, bib,
       CASE WHEN bib IS NULL THEN 'no_bib'
            WHEN count(entry_id) = 0 THEN 'unregistered'
            WHEN count(r.category) = 0 THEN 'no_result'
            WHEN count(*) FILTER (r.category = p.category) = 0 THEN 'other_category'
            WHEN count(*) FILTER (status = 'DNS') = count(*) THEN 'did_not_start'
            WHEN count(*) FILTER (status = 'DNF' AND laps < lap) = count(*) THEN 'out_before_lap'
       END AS problem
FROM (FROM award_placings SEMI JOIN stage_results USING (race_id, stage)) p
LEFT JOIN current_entries USING (race_id, bib)
LEFT JOIN stage_results r USING (race_id, stage, bib)
GROUP BY race_id, stage, p.category, award_type, lap, p.place, bib
HAVING problem IS NOT NULL
