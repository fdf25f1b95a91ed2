-- uses: filled_cells, first_anchor
SELECT *
FROM (
    SELECT race_id, file_name, sheet_idx, stage, anchor_row, anchor_col, col_no,
           max(cell_text) FILTER (row_no = anchor_row + 1) AS award_type,
           max(cell_text) FILTER (row_no = anchor_row + 2) AS unit,
           max(cell_text) FILTER (row_no = anchor_row + 3) AS scale
    FROM first_anchor JOIN filled_cells USING (race_id, file_name, sheet_idx)
    WHERE book_kind = 'schedule' AND col_no > anchor_col
    GROUP BY ALL
)
WHERE award_type IS NOT NULL
QUALIFY col_no - anchor_col = row_number() OVER (PARTITION BY race_id, file_name, sheet_idx, stage ORDER BY col_no)
