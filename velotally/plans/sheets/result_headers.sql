-- uses: filled_cells
-- The cells of each timing sheet's header row.
SELECT race_id, file_name, sheet_idx, row_no AS header_row, col_no, cell_text AS header
FROM filled_cells
JOIN (
    SELECT race_id, file_name, sheet_idx, book_kind, min(row_no) AS row_no
    FROM filled_cells
    WHERE book_kind = 'results' AND col_no = 1 AND cell_text = 'Pos.' AND row_no BETWEEN 1 AND 10
    GROUP BY ALL
) USING (race_id, file_name, sheet_idx, book_kind, row_no)
