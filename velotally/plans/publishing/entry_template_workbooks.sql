-- uses: scheduled_places
SELECT race_id, dense_rank() OVER (PARTITION BY race_id ORDER BY stage, category)::INT AS sheet_idx,
       stage || '_' || category AS title,
       3 + row_number() OVER (
           PARTITION BY race_id, stage, category ORDER BY file_name, p.sheet_idx, p.row_no, col_no, place
       )::INT AS row_no,
       lap, award_type, place
FROM scheduled_places p
WHERE category IS NOT NULL
