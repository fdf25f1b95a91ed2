-- uses: ingest_results, validate_result_sheets, penalize_missing_time
WITH reloaded AS (FROM ingest_results ANTI JOIN validate_result_sheets USING (race_id))
SELECT race_id, stage, category, origin, count(*) AS result_rows, count(DISTINCT bib) AS bibs,
       sum(time_us)::BIGINT AS time_us
FROM (
    SELECT *, 'reloaded' AS origin FROM reloaded
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM penalize_missing_time ANTI JOIN reloaded USING (race_id)
)
GROUP BY ALL
