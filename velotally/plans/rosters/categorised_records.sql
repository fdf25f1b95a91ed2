-- uses: export_records
-- Every record with its category, and whether its export is the race's newest.
WITH ages AS (
    SELECT export_id,
           row_number() OVER (PARTITION BY race_id ORDER BY exported_at DESC, export_id DESC) = 1 AS newest,
           row_number() OVER (
               PARTITION BY race_id, file_format ORDER BY exported_at DESC, export_id DESC
           ) = 1 AS newest_of_format
    FROM roster_files
)
SELECT race_id, entry_id, bib, transponder, first_name, last_name, team, rider_class,
       coalesce(m.category, rider_class) AS category, licence, uci_id, birthday, email,
       mailing_list, approved, file_format, newest, newest_of_format
FROM export_records
JOIN ages USING (export_id)
LEFT JOIN category_maps m ON m.map_name = 'roster' AND m.label = rider_class
