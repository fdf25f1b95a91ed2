WITH rides AS (
    FROM stage_results
    QUALIFY row_number() OVER (
        PARTITION BY race_id, stage, category, bib ORDER BY place, time_us, laps, status) = 1
), finishers AS (
    SELECT *, abs(time_us - quantile_disc(time_us, 0.5) OVER (
        PARTITION BY race_id, stage, category)) <= 1800000000 AS sound
    FROM rides
    WHERE place IS NOT NULL AND status IS NULL
), bests AS (
    SELECT race_id, stage, category, min(time_us) AS best_us, max(laps)::HUGEINT AS best_laps
    FROM finishers WHERE sound GROUP BY ALL
), charged AS (
    SELECT *, CASE WHEN sound THEN time_us + CASE
        WHEN best_laps > 0 AND laps < best_laps
        THEN (2 * (best_laps - laps) * best_us + best_laps) // (2 * best_laps) ELSE 0 END END AS own_us
    FROM finishers LEFT JOIN bests USING (race_id, stage, category)
), taken AS (
    SELECT race_id, stage, category, bib, row_number() OVER judged::INT AS pos, coalesce(
        max(own_us) OVER judged,
        first_value(own_us IGNORE NULLS) OVER (judged ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS taken_us
    FROM charged
    WINDOW judged AS (PARTITION BY race_id, stage, category ORDER BY place, bib)
), gaps AS (
    SELECT *, taken_us - lag(taken_us) OVER (PARTITION BY race_id, stage, category ORDER BY pos) AS gap
    FROM taken LEFT JOIN stage_rules USING (race_id, stage)
), official AS (
    SELECT *, CASE WHEN stage_type = 'time_trial' THEN taken_us ELSE
        max(taken_us) FILTER (gap IS NULL OR gap > 1000000) OVER (
            PARTITION BY race_id, stage, category ORDER BY pos) // 1000000 * 1000000 END AS official_us
    FROM gaps
)
SELECT race_id, stage, category, bib, CASE
    WHEN status IS NOT NULL THEN 'abandoned'
    WHEN place IS NULL THEN 'unplaced'
    WHEN official_us IS NULL THEN 'no_time'
    WHEN 100 * official_us > (100 + time_limit_pct)
        * min(official_us) OVER (PARTITION BY race_id, stage, category) THEN 'over_limit'
    ELSE 'classified' END AS outcome, pos, official_us::BIGINT AS time_us
FROM rides LEFT JOIN official USING (race_id, stage, category, bib)
