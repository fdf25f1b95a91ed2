-- uses: assign_sections, overlay_status, select_rename, parse_durations, validate_result_sheets
SELECT race_id, stage, sheet_idx, row_no, category,
       CASE WHEN regexp_full_match(t.place, '[0-9]{1,9}') THEN t.place::INT END AS place,
       a.bib, last_name, first_name,
       CASE WHEN regexp_full_match(t.laps, '[0-9]{1,9}') THEN t.laps::INT END AS laps,
       t.time_text, coalesce(time_us, 32400000000) AS time_us, status
FROM assign_sections a
JOIN overlay_status USING (race_id, file_name, sheet_idx, row_no)
JOIN select_rename t USING (race_id, file_name, sheet_idx, row_no)
JOIN parse_durations USING (race_id, file_name, sheet_idx, row_no)
JOIN race_stages USING (race_id, file_name)
ANTI JOIN validate_result_sheets USING (race_id, file_name, sheet_idx)
