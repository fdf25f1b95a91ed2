-- uses: stream_current_results
SELECT * FROM stage_results UNION ALL BY NAME SELECT * FROM stream_current_results
