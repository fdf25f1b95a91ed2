-- uses: titled_sheets
SELECT race_id, file_name, sheet_idx, title,
       CASE WHEN len(split(title, '_')) = 2 THEN split_part(title, '_', 1) END AS stage,
       CASE WHEN len(split(title, '_')) = 2 THEN split_part(title, '_', 2) END AS category
FROM titled_sheets
WHERE book_kind = 'placings'
