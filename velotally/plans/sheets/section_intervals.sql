-- uses: result_sheet_sections
SELECT race_id, file_name, sheet_idx, category, start_row, end_row
FROM result_sheet_sections JOIN category_maps USING (label)
WHERE map_name = 'results'
