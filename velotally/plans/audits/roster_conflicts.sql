SELECT race_id, field, number, count(*) AS entries, count(DISTINCT (first_name, last_name)) AS names,
       min(entry_id) AS first_entry_id, max(entry_id) AS kept_entry_id
FROM (
    SELECT *, 'bib' AS field, bib AS number FROM riders
    UNION ALL
    SELECT *, 'transponder', transponder FROM riders
)
WHERE number IS NOT NULL
GROUP BY ALL
HAVING entries > 1
