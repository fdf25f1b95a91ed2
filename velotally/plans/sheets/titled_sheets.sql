-- uses: filled_cells
-- Every sheet with the text in A1.
SELECT s.*, c.cell_text AS title
FROM (SELECT DISTINCT race_id, file_name, sheet_idx, book_kind FROM sheet_cells) s
LEFT JOIN (FROM filled_cells WHERE row_no = 1 AND col_no = 1) c USING (race_id, file_name, sheet_idx, book_kind)
