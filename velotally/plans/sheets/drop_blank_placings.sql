-- uses: filled_cells, sheet_keys, placing_columns
WITH complete AS (
    FROM placing_columns QUALIFY count(*) OVER (PARTITION BY race_id, file_name, sheet_idx) = 5
),
entries AS (
    SELECT *, CASE WHEN regexp_full_match(cell_text, '[0-9]{1,9}') THEN cell_text::INT END AS number
    FROM filled_cells
    JOIN complete USING (race_id, file_name, sheet_idx, col_no)
    JOIN sheet_keys USING (race_id, file_name, sheet_idx)
    WHERE book_kind = 'placings' AND row_no >= 4 AND stage IS NOT NULL
)
SELECT race_id, file_name, sheet_idx, row_no, stage, category,
       max(cell_text) FILTER (header = 'wertungstyp') AS award_type,
       max(number) FILTER (header = 'rundenanzahl') AS lap,
       max(number) FILTER (header = 'position') AS place,
       (max(number) FILTER (header = 'startnummer'))::BIGINT AS bib,
       (max(number) FILTER (header = 'transpondernummer'))::BIGINT AS transponder
FROM entries
GROUP BY ALL
HAVING bib IS NOT NULL OR transponder IS NOT NULL
