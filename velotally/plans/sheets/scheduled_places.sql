-- uses: explode_scale, recode_or_null, missing_stages
-- The scoring places of sound matrices, with where they came from.
SELECT p.*, category
FROM explode_scale p
JOIN recode_or_null USING (race_id, file_name, sheet_idx)
ANTI JOIN missing_stages USING (race_id, file_name, sheet_idx)
