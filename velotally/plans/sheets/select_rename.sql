-- uses: filled_cells, data_rows, result_columns
WITH named AS (
    SELECT race_id, file_name, sheet_idx, row_no, header,
           CASE WHEN cell_kind = 'time' THEN split_part(cell_text, '.', 1) ELSE cell_text END AS shown
    FROM filled_cells JOIN result_columns USING (race_id, file_name, sheet_idx, col_no)
    WHERE book_kind = 'results'
)
SELECT race_id, file_name, sheet_idx, row_no,
       max(shown) FILTER (header = 'Pos.') AS place,
       max(shown) FILTER (header = 'Nr.') AS bib,
       max(shown) FILTER (header = 'Name') AS last_name,
       max(shown) FILTER (header = 'Vorname') AS first_name,
       max(shown) FILTER (header = 'Anz.Rd.') AS laps,
       max(shown) FILTER (header = 'Gesamtzeit') AS time_text
FROM data_rows LEFT JOIN named USING (race_id, file_name, sheet_idx, row_no)
GROUP BY ALL
