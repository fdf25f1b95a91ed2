-- uses: rider_awards
SELECT race_id, category, award_type, bib, points,
       row_number() OVER (PARTITION BY race_id, category, award_type ORDER BY points DESC, bib)::INT AS pos,
       strict_points,
       row_number() OVER (PARTITION BY race_id, category, award_type ORDER BY strict_points DESC, bib)::INT AS strict_pos
FROM (
    SELECT race_id, category, award_type, bib, sum(credit)::BIGINT AS points,
           coalesce(sum(credit) FILTER (entered_type = award_type), 0)::BIGINT AS strict_points
    FROM rider_awards
    WHERE award_type IS NOT NULL
    GROUP BY ALL
)
