-- uses: individual_standings
WITH judged AS (
    SELECT race_id, bib,
           CASE WHEN count(status) > 0 THEN 'abandoned'
                WHEN count(DISTINCT stage) < max(race_length) THEN 'missed_stage'
                WHEN count(time_us) < count(*) THEN 'no_time'
                ELSE 'classified' END AS standing
    FROM (SELECT *, count(DISTINCT stage) OVER (PARTITION BY race_id) AS race_length FROM stage_results)
    GROUP BY ALL
)
SELECT race_id, category, bib, standing,
       CASE WHEN standing = 'classified'
            THEN row_number() OVER (PARTITION BY race_id, category, standing ORDER BY time_us, bib)::INT END AS pos,
       s.pos AS open_pos, time_us
FROM individual_standings s JOIN judged USING (race_id, bib)
