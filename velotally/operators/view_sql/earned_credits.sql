-- What each placing earns per award type, whether or not its bib is registered.
-- Both tables look small in Parquet and are large in memory, so neither may be broadcast.
SELECT /*+ MERGE(offers) */ race_id, stage, category, offers.award_type, bib, credit
FROM {award_placings} AS placings
JOIN (
    SELECT race_id, stage, category, lap, place, award_type, sum(credit) AS credit
    FROM {award_schedule}
    WHERE award_type IS NOT NULL
    GROUP BY ALL
) AS offers USING (race_id, stage, category, lap, place)
WHERE bib IS NOT NULL AND (NOT {match_award_type} OR placings.award_type = offers.award_type)
