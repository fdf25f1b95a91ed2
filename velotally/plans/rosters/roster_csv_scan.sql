-- uses: export_records
SELECT * EXCLUDE (file_format, exported_at) FROM export_records WHERE file_format = 'csv'
