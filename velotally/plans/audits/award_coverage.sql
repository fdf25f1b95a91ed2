WITH offered AS (
    SELECT race_id, stage, category, lap, place, count(*) AS scheduled, sum(credit)::BIGINT AS credit
    FROM award_schedule
    GROUP BY ALL
),
taken AS (
    SELECT race_id, stage, category, lap, place, count(*) AS entered, count(DISTINCT bib) AS bibs
    FROM award_placings
    WHERE bib IS NOT NULL
    GROUP BY ALL
)
SELECT race_id, stage, category, lap, place,
       CASE WHEN t.entered IS NULL THEN 'unfilled' WHEN o.scheduled IS NULL THEN 'unscheduled'
            WHEN t.bibs > 1 THEN 'contested' END AS problem,
       coalesce(o.scheduled, 0) AS scheduled, coalesce(o.credit, 0) AS credit,
       coalesce(t.entered, 0) AS entered, coalesce(t.bibs, 0) AS bibs
FROM offered o FULL JOIN taken t USING (race_id, stage, category, lap, place)
WHERE problem IS NOT NULL AND category IS NOT NULL AND lap IS NOT NULL AND place IS NOT NULL
