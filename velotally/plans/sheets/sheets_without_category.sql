-- uses: titled_sheets, find_markers
SELECT race_id, file_name, sheet_idx FROM titled_sheets WHERE book_kind = 'results'
EXCEPT
SELECT race_id, file_name, sheet_idx FROM find_markers WHERE level = 1
