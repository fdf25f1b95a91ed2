-- uses: stage_calendar, rider_awards
WITH so_far AS (
    SELECT race_id, category, award_type, today.stage_no, today.stage, bib, sum(credit)::BIGINT AS points
    FROM rider_awards JOIN stage_calendar earlier USING (race_id, stage) JOIN stage_calendar today USING (race_id)
    WHERE earlier.stage_no <= today.stage_no AND award_type IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT *, points - lead(points) OVER standing AS margin
    FROM so_far
    WINDOW standing AS (PARTITION BY race_id, category, award_type, stage_no ORDER BY points DESC, bib)
    QUALIFY row_number() OVER standing = 1
)
SELECT *,
       bib IS DISTINCT FROM lag(bib) OVER (PARTITION BY race_id, category, award_type ORDER BY stage_no) AS new_leader
FROM leaders
