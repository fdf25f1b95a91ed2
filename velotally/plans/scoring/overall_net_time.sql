-- uses: overall_times
SELECT race_id, bib, category, gross_us, bonus_s, net_us AS time_us FROM overall_times
