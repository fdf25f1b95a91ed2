-- uses: titled_sheets
SELECT race_id, file_name, sheet_idx, title, category
FROM titled_sheets LEFT JOIN category_maps ON map_name = 'schedule' AND label = title
WHERE book_kind = 'schedule'
