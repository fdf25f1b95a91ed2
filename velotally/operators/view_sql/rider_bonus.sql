-- Each registered rider's bonus seconds over a whole race.
SELECT race_id, bib, sum(bonus_s) AS bonus_s FROM {stage_bonus} GROUP BY race_id, bib
