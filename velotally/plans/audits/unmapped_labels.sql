-- uses: filled_cells, titled_sheets, data_rows
WITH lone_cells AS (
    SELECT * REPLACE (row_no + 1 AS row_no)
    FROM filled_cells
    WHERE book_kind = 'results' AND row_no > 1
    QUALIFY count(*) OVER (PARTITION BY race_id, file_name, sheet_idx, row_no) = 1
),
found (map_name, label, race_id) AS (
    SELECT 'roster', rider_class, race_id FROM riders
    UNION ALL
    SELECT 'schedule', title, race_id FROM titled_sheets WHERE book_kind = 'schedule'
    UNION ALL
    SELECT 'results', cell_text, race_id
    FROM lone_cells JOIN data_rows USING (race_id, file_name, sheet_idx, row_no)
    WHERE col_no IN (1, 2) AND cell_text NOT IN ('DNF', 'DNS')
)
SELECT map_name, label, count(*) AS uses, count(DISTINCT race_id) AS races
FROM found ANTI JOIN category_maps USING (map_name, label)
WHERE trim(label, ' ') <> ''
GROUP BY ALL
