-- The latest registration of each bib.
SELECT race_id, bib, entry.*
FROM (
    SELECT race_id, bib, max_by(struct(first_name, last_name, team), {recency}) AS entry
    FROM {riders}
    WHERE bib IS NOT NULL
    GROUP BY race_id, bib
)
