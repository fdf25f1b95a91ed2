-- The dated stages of each race, numbered.
SELECT race_id, stage, row_number() OVER (PARTITION BY race_id ORDER BY stage_date, stage)::INT AS stage_no
FROM race_stages
WHERE stage_date IS NOT NULL
