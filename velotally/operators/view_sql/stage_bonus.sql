-- Each registered rider's bonus seconds per stage.
SELECT race_id, stage, bib, sum(credit) AS bonus_s
-- One shuffle by rider serves the roster check, this sum and the sum over the whole race.
FROM (
    SELECT /*+ REPARTITION(race_id, bib) */ race_id, stage, bib, credit
    FROM {earned_credits}
    WHERE award_type = {bonus_type}
) SEMI JOIN {registered_riders} USING (race_id, bib)
GROUP BY race_id, stage, bib
