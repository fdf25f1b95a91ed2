-- uses: titled_sheets, sheets_without_category, result_columns, assign_sections, parse_durations
WITH problems AS (
    SELECT *, 1 AS precedence, 'no_heading' AS problem FROM sheets_without_category
    UNION ALL
    SELECT race_id, file_name, sheet_idx, 2, 'no_header'
    FROM titled_sheets ANTI JOIN result_columns USING (race_id, file_name, sheet_idx)
    WHERE book_kind = 'results'
    UNION ALL
    SELECT race_id, file_name, sheet_idx, 3, 'missing_column'
    FROM result_columns
    GROUP BY race_id, file_name, sheet_idx
    HAVING count(*) < 6
    UNION ALL
    SELECT race_id, file_name, sheet_idx, 4, 'bad_time'
    FROM parse_durations JOIN assign_sections USING (race_id, file_name, sheet_idx, row_no)
    WHERE time_text IS NOT NULL AND time_us IS NULL
)
SELECT race_id, file_name, sheet_idx, arg_min(problem, precedence) AS problem
FROM problems SEMI JOIN race_stages USING (race_id, file_name)
GROUP BY ALL
