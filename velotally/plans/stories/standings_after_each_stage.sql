-- uses: stage_calendar, penalize_missing_time, stage_bonus, rider_totals
WITH amounts AS (
    SELECT race_id, stage, bib, time_us, true AS ridden FROM penalize_missing_time
    UNION ALL
    SELECT race_id, stage, bib, -bonus_s * 1000000, false FROM stage_bonus
),
so_far AS (
    SELECT race_id, today.stage_no, today.stage, bib, sum(time_us)::BIGINT AS time_us
    FROM amounts JOIN stage_calendar earlier USING (race_id, stage) JOIN stage_calendar today USING (race_id)
    WHERE earlier.stage_no <= today.stage_no
    GROUP BY ALL
    HAVING bool_or(ridden)
),
ranked AS (
    SELECT race_id, stage_no, stage, category, bib, (row_number() OVER standing)::INT AS pos, time_us,
           time_us - first(time_us) OVER standing AS gap_us
    FROM so_far JOIN rider_totals USING (race_id, bib)
    WINDOW standing AS (PARTITION BY race_id, stage_no, category ORDER BY time_us, bib)
)
SELECT *, lag(pos) OVER (PARTITION BY race_id, bib ORDER BY stage_no) - pos AS places_gained FROM ranked
