-- uses: export_records
-- The last record of each entry in each export.
SELECT *
FROM export_records
WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY export_id, entry_id ORDER BY record_no DESC) = 1
