-- uses: rider_totals
SELECT race_id, category, bib, gross_us,
       row_number() OVER (PARTITION BY race_id, category ORDER BY gross_us, bib)::INT AS pos
FROM rider_totals
