-- uses: rider_awards
SELECT race_id, stage, bib, sum(credit)::BIGINT AS bonus_s FROM rider_awards WHERE award_type = 'Zeit' GROUP BY ALL
