-- The distinct cells that are not blank.
SELECT DISTINCT race_id, file_name, sheet_idx, book_kind, row_no, col_no, cell_text, cell_kind
FROM sheet_cells
WHERE trim(cell_text, ' ') <> ''
