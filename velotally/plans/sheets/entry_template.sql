SELECT race_id, stage, category, stage || '_' || category AS title,
       row_number() OVER (
           PARTITION BY race_id, stage, category ORDER BY lap NULLS FIRST, award_type NULLS FIRST, place
       )::INT AS line,
       lap, award_type, place, NULL::BIGINT AS bib, NULL::BIGINT AS transponder
FROM award_schedule
WHERE category IS NOT NULL
