-- uses: missing_stages, sheet_keys, placing_columns, resolve_bib
SELECT race_id, file_name, sheet_idx, 'missing_stage' AS problem, count(*) AS faults
FROM missing_stages
GROUP BY ALL
UNION ALL
SELECT race_id, file_name, sheet_idx, 'bad_title', 1 FROM sheet_keys WHERE stage IS NULL
UNION ALL
SELECT race_id, file_name, sheet_idx, 'missing_column', 5 - count(header)
FROM sheet_keys LEFT JOIN placing_columns USING (race_id, file_name, sheet_idx)
GROUP BY ALL
HAVING count(header) < 5
UNION ALL
SELECT race_id, file_name, sheet_idx, 'unknown_transponder', count(*)
FROM resolve_bib
WHERE NOT resolved
GROUP BY ALL
