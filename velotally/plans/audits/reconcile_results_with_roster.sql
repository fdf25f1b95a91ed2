-- uses: current_entries
WITH checked AS (
    SELECT race_id, bib, [
               CASE WHEN entry_id IS NULL THEN 'unregistered' END,
               CASE WHEN entry_id IS NOT NULL AND r.category IS DISTINCT FROM e.category THEN 'category_differs' END,
               CASE WHEN entry_id IS NOT NULL
                     AND (r.first_name, r.last_name) IS DISTINCT FROM (e.first_name, e.last_name)
                    THEN 'name_differs' END,
               CASE WHEN count(*) OVER (PARTITION BY race_id, bib, stage) > 1 THEN 'repeated_stage' END,
               CASE WHEN count(DISTINCT r.category) OVER (PARTITION BY race_id, bib) > 1 THEN 'several_categories' END
           ] AS problems
    FROM stage_results r LEFT JOIN current_entries e USING (race_id, bib)
)
SELECT race_id, bib, problem, count(*) AS result_rows
FROM (SELECT race_id, bib, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT race_id, bib, 'no_results', 0
FROM current_entries ANTI JOIN stage_results USING (race_id, bib)
WHERE race_id IN (SELECT race_id FROM stage_results)
