-- uses: resolve_bib
SELECT * EXCLUDE (transponder, resolved) FROM resolve_bib WHERE resolved
