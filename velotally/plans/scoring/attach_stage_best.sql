-- uses: lap_adjusted_results
SELECT * EXCLUDE (adjusted_us) FROM lap_adjusted_results
