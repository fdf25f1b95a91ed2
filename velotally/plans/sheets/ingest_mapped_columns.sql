-- uses: ingest_results, result_headers
WITH further AS (
    SELECT race_id, stage, sheet_idx, row_no,
           max(text) FILTER (header = 'Verein') AS team,
           max(text) FILTER (header = 'Bemerkung') AS remark,
           max(text) FILTER (
               header = 'Ø Runde' AND regexp_full_match(text, '[0-9]{1,9}(\.[0-9]+)?')
           )::DOUBLE AS mean_lap_s
    FROM (
        SELECT race_id, file_name, sheet_idx, header, min(col_no) AS col_no
        FROM result_headers GROUP BY ALL)
    JOIN (
        SELECT *, if(cell_kind = 'time', left(cell_text, 8), cell_text) AS text
        FROM filled_cells WHERE book_kind = 'results'
    ) USING (race_id, file_name, sheet_idx, col_no)
    JOIN race_stages USING (race_id, file_name)
    GROUP BY ALL
)
SELECT * FROM ingest_results LEFT JOIN further USING (race_id, stage, sheet_idx, row_no)
