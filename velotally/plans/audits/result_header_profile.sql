-- uses: filled_cells, result_headers
SELECT header, count(DISTINCT (race_id, file_name, sheet_idx)) AS sheets, count(DISTINCT race_id) AS races,
       min(col_no) AS first_col, max(col_no) AS last_col,
       count(*) FILTER (row_no > header_row AND cell_kind = 'text') AS text_cells,
       count(*) FILTER (row_no > header_row AND cell_kind = 'number') AS number_cells,
       count(*) FILTER (row_no > header_row AND cell_kind = 'time') AS time_cells
FROM result_headers JOIN filled_cells USING (race_id, file_name, sheet_idx, col_no)
WHERE book_kind = 'results'
GROUP BY header
