SELECT * REPLACE (coalesce(time_us, 32400000000) AS time_us) FROM stage_results
