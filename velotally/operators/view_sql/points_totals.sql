-- Each registered rider's credits per category and award type, over all stages.
SELECT race_id, category, award_type, bib, first_name, last_name, points
FROM (
    SELECT race_id, category, award_type, bib, sum(credit) AS points
    FROM {earned_credits}
    GROUP BY ALL
) JOIN {registered_riders} USING (race_id, bib)
