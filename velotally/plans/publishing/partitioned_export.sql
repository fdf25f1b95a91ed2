-- uses: points_standings
SELECT *,
       row_number() OVER (PARTITION BY race_id ORDER BY category, award_type, pos)::INT AS record_no
FROM points_standings
