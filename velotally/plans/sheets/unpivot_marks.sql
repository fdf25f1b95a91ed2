-- uses: filled_cells, header_run
SELECT race_id, file_name, sheet_idx, row_no, col_no, stage, lap, award_type, unit, scale
FROM header_run
JOIN filled_cells USING (race_id, file_name, sheet_idx, col_no)
LEFT JOIN (
    SELECT race_id, file_name, sheet_idx, row_no, col_no AS anchor_col, try_cast(cell_text AS INT) AS lap
    FROM filled_cells
    WHERE book_kind = 'schedule' AND regexp_full_match(cell_text, '[0-9]{1,9}')
) USING (race_id, file_name, sheet_idx, row_no, anchor_col)
WHERE book_kind = 'schedule' AND row_no >= anchor_row + 4 AND cell_text LIKE 'x%'
