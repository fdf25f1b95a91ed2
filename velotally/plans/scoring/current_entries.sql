-- The latest registration of each bib.
SELECT *
FROM riders
WHERE bib IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, bib ORDER BY entry_id DESC) = 1
