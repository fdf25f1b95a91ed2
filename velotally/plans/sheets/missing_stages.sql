-- uses: titled_sheets, first_anchor
-- One row per award matrix and stage of its race that it does not name.
SELECT race_id, t.file_name, sheet_idx, stage
FROM titled_sheets t JOIN race_stages USING (race_id)
WHERE book_kind = 'schedule'
EXCEPT
SELECT race_id, file_name, sheet_idx, stage FROM first_anchor
