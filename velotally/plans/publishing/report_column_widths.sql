-- uses: individual_standings
SELECT race_id, column_name, (4 + greatest(length(column_name), max(length(shown))))::INT AS width
FROM (
    SELECT race_id, unnest(['bib', 'last_name', 'first_name', 'time_text']) AS column_name,
           unnest([bib::VARCHAR, last_name, first_name, time_text]) AS shown
    FROM individual_standings
)
GROUP BY race_id, column_name
