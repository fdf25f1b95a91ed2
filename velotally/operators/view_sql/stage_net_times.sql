-- Every result with its stage bonus and its net time, without and with the lap charge.
SELECT race_id, stage, category, bib, status, time_us, adjusted_us, bonus_s,
    time_us - coalesce(bonus_s, 0) * 1000000 AS net_us,
    adjusted_us - coalesce(bonus_s, 0) * 1000000 AS adjusted_net_us
FROM {charged_results} LEFT JOIN {stage_bonus} USING (race_id, stage, bib)
