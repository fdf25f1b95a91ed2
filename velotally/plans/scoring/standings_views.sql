-- uses: points_totals, lap_adjusted_results, stage_net_times, overall_times_with_team
WITH measures (view_name, race_id, measure) AS (
    SELECT 'points_totals', race_id, points FROM points_totals
    UNION ALL SELECT 'rider_bonus', race_id, bonus_s FROM rider_bonus
    UNION ALL SELECT 'stage_bonus', race_id, bonus_s FROM stage_bonus
    UNION ALL SELECT 'stage_best', race_id, best_time_us FROM stage_best
    UNION ALL SELECT 'lap_adjusted_results', race_id, adjusted_us FROM lap_adjusted_results
    UNION ALL SELECT 'stage_net_times', race_id, net_us FROM stage_net_times
    UNION ALL SELECT 'gross_totals', race_id, gross_us FROM rider_totals
    UNION ALL SELECT 'overall_times', race_id, adjusted_net_us FROM overall_times
    UNION ALL SELECT 'overall_times_with_team', race_id, net_us FROM overall_times_with_team
)
SELECT view_name, race_id, count(*) AS row_count, sum(measure)::BIGINT AS total FROM measures GROUP BY ALL
