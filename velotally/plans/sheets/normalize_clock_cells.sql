SELECT race_id, file_name, sheet_idx, row_no, col_no, regexp_replace(cell_text, '\.[0-9]+$', '') AS cell_text
FROM sheet_cells
WHERE cell_kind = 'time'
