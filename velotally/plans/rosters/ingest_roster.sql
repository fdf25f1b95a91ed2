-- uses: categorised_records
SELECT * EXCLUDE (file_format, newest, newest_of_format) FROM categorised_records WHERE newest
