-- uses: merge_result_corrections, rider_bonus
-- The general classification once the whole feed is applied.
SELECT race_id, category, row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, bib)::INT AS pos,
       bib, results, time_us
FROM (
    SELECT race_id, bib, first(category ORDER BY stage, category) AS category, count(*) AS results,
           (sum(coalesce(time_us, 32400000000)) - coalesce(max(bonus_s), 0) * 1000000)::BIGINT AS time_us
    FROM merge_result_corrections LEFT JOIN rider_bonus USING (race_id, bib)
    GROUP BY race_id, bib
)
