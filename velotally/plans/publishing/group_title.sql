-- uses: points_totals
SELECT DISTINCT race_id, category, award_type, category || '_' || award_type AS title FROM points_totals
