-- uses: scheduled_places
SELECT race_id, stage, category, award_type, lap, place, credit, unit FROM scheduled_places
