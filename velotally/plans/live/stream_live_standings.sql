-- uses: corrected_standings
SELECT * FROM corrected_standings SEMI JOIN result_feed USING (race_id)
