-- uses: result_headers
-- Where each required header stands.
SELECT race_id, file_name, sheet_idx, header_row, header, min(col_no) AS col_no
FROM result_headers
WHERE header IN ('Pos.', 'Nr.', 'Name', 'Vorname', 'Anz.Rd.', 'Gesamtzeit')
GROUP BY ALL
