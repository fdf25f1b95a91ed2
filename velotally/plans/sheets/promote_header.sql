-- uses: select_rename, result_columns
SELECT race_id, file_name, sheet_idx, row_no, header_row, 6 - coalesce(found, 0) AS missing_columns,
       last_name, time_text
FROM select_rename
LEFT JOIN (
    SELECT race_id, file_name, sheet_idx, header_row, count(*) AS found FROM result_columns GROUP BY ALL
) USING (race_id, file_name, sheet_idx)
