-- uses: current_entries
-- The results that belong to a known person.
SELECT r.*, uci_id FROM stage_results r JOIN current_entries USING (race_id, bib) WHERE uci_id IS NOT NULL
