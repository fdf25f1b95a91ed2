-- uses: data_rows
SELECT r.*, s.stage FROM data_rows r JOIN race_stages s USING (race_id, file_name)
