-- uses: csv_exports, json_exports, listed_entries
WITH last_exports AS (
    SELECT race_id, last(export_id ORDER BY exported_at, export_id) AS last_id
    FROM (FROM csv_exports UNION ALL BY NAME FROM json_exports)
    GROUP BY race_id
)
SELECT race_id, entry_id, bib, transponder, last_name, team, rider_class,
       make_timestamp(min(epoch_us(exported_at)) OVER (PARTITION BY race_id, entry_id)) AS first_seen,
       make_timestamp(epoch_us(exported_at)) AS last_seen,
       export_id = last_id AS active
FROM listed_entries JOIN last_exports USING (race_id)
QUALIFY row_number() OVER (PARTITION BY race_id, entry_id ORDER BY exported_at DESC, export_id DESC) = 1
