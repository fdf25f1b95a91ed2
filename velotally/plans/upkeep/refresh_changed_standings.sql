-- uses: individual_standings, corrected_standings
SELECT race_id, bib,
       CASE WHEN a.pos IS NULL THEN 'added' WHEN b.pos IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.category AS old_category, a.pos AS old_pos, a.time_us AS old_time_us,
       b.category AS new_category, b.pos AS new_pos, b.time_us AS new_time_us
FROM individual_standings a FULL JOIN corrected_standings b USING (race_id, bib)
WHERE (a.category, a.pos, a.time_us) IS DISTINCT FROM (b.category, b.pos, b.time_us)
