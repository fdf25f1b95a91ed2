-- Each rider's total in a race: gross and net, without and with the lap charge.
SELECT *, gross_us - bonus_s * 1000000 AS net_us, adjusted_us - bonus_s * 1000000 AS adjusted_net_us
FROM (
    SELECT race_id, bib, category, last_name, first_name, results, gross_us, adjusted_us,
        coalesce(bonus_s, 0) AS bonus_s
    FROM {gross_totals} LEFT JOIN {rider_bonus} USING (race_id, bib)
)
