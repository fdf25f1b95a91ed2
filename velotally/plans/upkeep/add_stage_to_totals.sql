-- uses: penalize_missing_time
WITH newest AS (
    SELECT race_id, stage, true AS is_newest
    FROM race_stages
    WHERE stage_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY stage_date DESC, stage DESC) = 1
)
SELECT race_id, bib, count(*) AS results, sum(time_us)::BIGINT AS total_us,
       (sum(time_us) FILTER (is_newest IS NULL))::BIGINT AS previous_us,
       CASE count(is_newest) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM penalize_missing_time LEFT JOIN newest USING (race_id, stage)
GROUP BY ALL
