-- uses: stage_net_times
SELECT race_id, stage, category, bib, net_us FROM stage_net_times
