-- uses: find_markers
WITH sheet_ends AS (
    SELECT race_id, file_name, sheet_idx, max(row_no) + 1 AS past_last
    FROM sheet_cells
    WHERE book_kind = 'results'
    GROUP BY ALL
)
SELECT race_id, file_name, sheet_idx, m.row_no AS start_row,
       coalesce(min(n.row_no) FILTER (n.row_no > m.row_no AND n.level <= m.level), max(past_last)) AS end_row,
       m.level, m.label
FROM find_markers m
JOIN find_markers n USING (race_id, file_name, sheet_idx)
JOIN sheet_ends USING (race_id, file_name, sheet_idx)
GROUP BY ALL
