-- uses: select_rename
SELECT race_id, file_name, sheet_idx, row_no, time_text,
       CASE WHEN regexp_full_match(time_text, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
            THEN epoch_us(try_cast(time_text AS INTERVAL)) END AS time_us
FROM select_rename
