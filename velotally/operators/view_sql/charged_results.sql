-- Every result with the penalty for a missing time and the charge for laps not ridden.
SELECT * EXCEPT (missed, rest),
    -- The best time is divided first, so that a mistyped lap count cannot overflow the product.
    time_us + if(
        best_laps > 0 AND missed > 0,
        (best_time_us - rest) DIV best_laps * missed
            + (rest * missed + best_laps DIV 2) DIV best_laps,
        0
    ) AS adjusted_us
FROM (
    SELECT ride.race_id, ride.stage, ride.category, bib, last_name, first_name, status, laps,
        coalesce(time_us, {penalty_us}) AS time_us, best_time_us, best_laps,
        bigint(best_laps) - laps AS missed, pmod(best_time_us, greatest(best_laps, 1)) AS rest
    FROM {stage_results} AS ride
    -- Spark skips a left join whose columns a statement does not use. The hash gives the join
    -- shuffles of its own, in which adaptive execution can split a mass event.
    LEFT JOIN {stage_best} AS best
        ON ride.race_id = best.race_id AND ride.stage = best.stage AND ride.category = best.category
        AND hash(ride.stage) = hash(best.stage)
    WHERE ride.race_id IS NOT NULL AND ride.stage IS NOT NULL AND ride.category IS NOT NULL
)
