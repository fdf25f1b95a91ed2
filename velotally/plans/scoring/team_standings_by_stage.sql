-- uses: top_n_per_stage
SELECT race_id, category, row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, team)::INT AS pos,
       team, counted, time_us, duration_text(time_us) AS time_text
FROM (
    SELECT race_id, category, team, count(*) AS counted, sum(time_us)::BIGINT AS time_us
    FROM top_n_per_stage
    GROUP BY ALL
)
