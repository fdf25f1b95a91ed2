-- uses: filled_cells
SELECT race_id, file_name, sheet_idx, row_no, try_cast(cell_text AS BIGINT) AS bib
FROM filled_cells
WHERE book_kind = 'results' AND col_no = 2 AND regexp_full_match(cell_text, '[0-9]{1,3}')
