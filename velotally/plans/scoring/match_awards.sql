SELECT race_id, stage, category, lap, place, s.award_type, p.award_type AS entered_type, credit, unit, bib
FROM award_schedule s JOIN award_placings p USING (race_id, stage, category, lap, place)
