-- uses: points_totals
SELECT race_id, column_name, (4 + greatest(length(column_name), max(length(shown))))::INT AS width
FROM (
    SELECT race_id, unnest(['bib', 'first_name', 'last_name', 'points']) AS column_name,
           unnest([bib::VARCHAR, first_name, last_name, points::VARCHAR]) AS shown
    FROM points_totals
)
GROUP BY race_id, column_name
