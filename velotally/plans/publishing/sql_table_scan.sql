SELECT race_id, transponder, bib FROM riders
