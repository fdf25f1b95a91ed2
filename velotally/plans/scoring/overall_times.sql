-- uses: rider_totals, rider_bonus
SELECT t.*, coalesce(b.bonus_s, 0) AS bonus_s,
       gross_us - coalesce(b.bonus_s, 0) * 1000000 AS net_us,
       adjusted_us - coalesce(b.bonus_s, 0) * 1000000 AS adjusted_net_us
FROM rider_totals t LEFT JOIN rider_bonus b USING (race_id, bib)
