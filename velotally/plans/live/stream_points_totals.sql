-- uses: rider_awards
SELECT race_id, category, award_type, bib, count(*) AS awards, sum(credit)::BIGINT AS points
FROM rider_awards
WHERE award_type IS NOT NULL
GROUP BY ALL
