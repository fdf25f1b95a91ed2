-- uses: filled_cells
SELECT c.race_id, c.file_name, sheet_idx, stage, row_no AS anchor_row, col_no AS anchor_col
FROM filled_cells c JOIN race_stages s ON s.race_id = c.race_id AND s.stage = c.cell_text
WHERE book_kind = 'schedule' AND row_no BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY c.race_id, c.file_name, sheet_idx, stage ORDER BY row_no, col_no) = 1
