-- uses: filled_cells
-- Where each required header of an award sheet stands.
SELECT race_id, file_name, sheet_idx, cell_text AS header, min(col_no) AS col_no
FROM filled_cells
WHERE book_kind = 'placings' AND row_no = 3
  AND cell_text IN ('rundenanzahl', 'wertungstyp', 'position', 'startnummer', 'transpondernummer')
GROUP BY ALL
