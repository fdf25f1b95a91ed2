-- uses: stage_bonus
SELECT race_id, bib, sum(bonus_s)::BIGINT AS bonus_s FROM stage_bonus GROUP BY ALL
