-- uses: drop_blank_placings
SELECT p.* REPLACE (coalesce(p.bib, r.bib) AS bib), p.bib IS NOT NULL OR r.race_id IS NOT NULL AS resolved
FROM drop_blank_placings p
LEFT JOIN (
    FROM riders QUALIFY row_number() OVER (PARTITION BY race_id, transponder ORDER BY entry_id DESC) = 1
) r ON r.race_id = p.race_id AND r.transponder = p.transponder
