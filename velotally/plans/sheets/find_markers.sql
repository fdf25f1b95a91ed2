-- uses: filled_cells
SELECT race_id, file_name, sheet_idx, row_no,
       CASE WHEN m.label IS NULL THEN 2 ELSE 1 END AS level, cell_text AS label, m.category
FROM filled_cells LEFT JOIN category_maps m ON m.map_name = 'results' AND m.label = cell_text
WHERE book_kind = 'results' AND col_no IN (1, 2) AND (m.label IS NOT NULL OR cell_text IN ('DNF', 'DNS'))
QUALIFY row_number() OVER (PARTITION BY race_id, file_name, sheet_idx, row_no ORDER BY level, col_no) = 1
