-- uses: charged_results
SELECT race_id, bib, category, last_name, first_name,
       count(*) OVER rider AS results,
       (sum(time_us) OVER rider)::BIGINT AS gross_us,
       (sum(adjusted_us) OVER rider)::BIGINT AS adjusted_us
FROM charged_results
WINDOW rider AS (PARTITION BY race_id, bib)
QUALIFY row_number() OVER (
    PARTITION BY race_id, bib ORDER BY stage, category, last_name NULLS FIRST, first_name NULLS FIRST
) = 1
