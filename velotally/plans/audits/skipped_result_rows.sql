-- uses: filled_cells, find_markers
SELECT race_id, file_name, sheet_idx, row_no, cell_text AS bib_text,
       CASE WHEN listed IS NULL THEN 'unlisted_file'
            WHEN first_heading IS NULL OR first_heading > row_no THEN 'no_heading_above'
            WHEN length(trim(cell_text, ' ')) > 3 THEN 'long_bib'
            WHEN contains(cell_text, ' ') THEN 'padded_bib' END AS reason
FROM filled_cells
LEFT JOIN (SELECT DISTINCT race_id, file_name, true AS listed FROM race_stages) USING (race_id, file_name)
LEFT JOIN (
    SELECT race_id, file_name, sheet_idx, min(row_no) AS first_heading FROM find_markers WHERE level = 1 GROUP BY ALL
) USING (race_id, file_name, sheet_idx)
WHERE book_kind = 'results' AND col_no = 2 AND regexp_full_match(cell_text, ' *[0-9]+ *') AND reason IS NOT NULL
