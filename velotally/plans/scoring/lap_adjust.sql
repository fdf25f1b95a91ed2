-- uses: lap_adjusted_results
SELECT * FROM lap_adjusted_results WHERE adjusted_us <> time_us
