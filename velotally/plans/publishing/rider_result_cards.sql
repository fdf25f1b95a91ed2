-- uses: individual_standings, points_standings
WITH rides AS (
    SELECT race_id, bib,
           list(struct_pack(stage, place, time_us, status)
                ORDER BY stage, place NULLS FIRST, time_us NULLS FIRST, status NULLS FIRST) AS stages
    FROM stage_results
    GROUP BY ALL
),
scored AS (
    SELECT race_id, bib, list(struct_pack(category, award_type, pos, points) ORDER BY category, award_type) AS awards
    FROM points_standings
    GROUP BY ALL
)
SELECT race_id, bib, category, pos, last_name, time_text, stages, coalesce(awards, []) AS awards
FROM individual_standings JOIN rides USING (race_id, bib) LEFT JOIN scored USING (race_id, bib)
