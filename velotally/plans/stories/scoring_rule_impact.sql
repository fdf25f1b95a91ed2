-- uses: overall_times
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY race_id, category, variant ORDER BY net_us, bib) AS usual_pos,
           row_number() OVER (PARTITION BY race_id, category, variant ORDER BY time_us, bib) AS pos
    FROM (
        SELECT *, unnest(['no_bonus', 'with_laps', 'with_laps_no_bonus']) AS variant,
               unnest([gross_us, adjusted_net_us, adjusted_us]) AS time_us
        FROM overall_times
    )
)
SELECT race_id, category, variant, count(*) AS riders, count(*) FILTER (pos <> usual_pos) AS moved,
       max(abs(pos - usual_pos))::INT AS largest_move,
       max(bib) FILTER (usual_pos = 1) AS usual_winner, max(bib) FILTER (pos = 1) AS winner
FROM ranked
GROUP BY ALL
