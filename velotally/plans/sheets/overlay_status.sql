-- uses: data_rows, result_sheet_sections
SELECT r.*, s.label AS status
FROM data_rows r
LEFT JOIN (FROM result_sheet_sections WHERE level = 2) s
  ON s.race_id = r.race_id AND s.file_name = r.file_name AND s.sheet_idx = r.sheet_idx
 AND r.row_no >= s.start_row AND r.row_no < s.end_row
