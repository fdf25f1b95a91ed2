-- uses: data_rows, section_intervals
SELECT r.*, s.category
FROM data_rows r JOIN section_intervals s USING (race_id, file_name, sheet_idx)
WHERE r.row_no >= s.start_row AND r.row_no < s.end_row
